"""Queries that run each operator on a directory of ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Where some or all result columns can be expressed in SQL, a constant next to the query holds the DuckDB equivalent.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from tailback.llm.decontamination import ContaminationSearch
from tailback.llm.documents import DOC_KEY_COLUMNS, with_doc_keys
from tailback.llm.jaccard import JaccardJoin
from tailback.llm.language_model import NgramModel
from tailback.llm.packing import pack_documents
from tailback.llm.quality import QualityClassifier
from tailback.llm.substrings import remove_repeated_substrings
from tailback.llm.templates import extract_main_text
from tailback.llm.toxicity import ClassifierChain
from tailback.llm.warc import (
    ORIGINAL_PAGE_ID_FIELD,
    PAGE_ID_FIELD,
    ContentArchive,
    get_header_field,
    build_page_records,
)
from tailback.operators.groups import lookup_join
from tailback.session import new_scratch_path
from tailback.sources.tables import table_path

# A document is rejected if it is more likely toxic than not.
MAX_TOXICITY = 0.5

_LOWER_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def moderation_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on two targets from ``labels``: ``spam`` (low quality), then ``toxic``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    labels = labels.select("doc_id", (1 - col("quality")).alias("spam"), "toxic")
    return ClassifierChain.fit(
        read_corpus_table(spark, data_dir, "documents"), labels, ["spam", "toxic"]
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 10)
    model = NgramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, ' ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY doc_id, held_out, n"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels for two thirds of the IDs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    classifier = QualityClassifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then read the archive back and return the record metadata."""
    archive = ContentArchive(spark, new_scratch_path(spark, "web-archive"))
    archive.write(build_page_records(read_corpus_table(spark, data_dir, "pages")))
    return archive.read().select(
        get_header_field("record", PAGE_ID_FIELD).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        get_header_field("record", "WARC-Type").alias("record_type"),
        get_header_field("record", ORIGINAL_PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN first_id END AS refers_to
FROM firsts"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``moderation_chain`` probabilities and whether it is rejected as ``toxic``."""
    probabilities = moderation_chain(spark, data_dir).probabilities("text")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", probabilities.alias("found")
    )
    return docs.select(
        "doc_id",
        (col("found.toxic") > MAX_TOXICITY).alias("toxic"),
        col("found.toxic").alias("toxic_score"),
        col("found.spam").alias("spam_score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words seen in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and token ID checksum."""
    segments = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark items and maximum overlap with any item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = ContaminationSearch().find(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    matches = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set("item_id").alias("items"), F.max("overlap").alias("overlap")
    )
    return lookup_join(with_doc_keys(docs), matches, DOC_KEY_COLUMNS, "left").select(
        "doc_id",
        col("overlap").isNotNull().alias("contaminated"),
        coalesce("overlap", lit(0.0)).alias("overlap"),
        coalesce(
            array_join(array_sort("items").cast("array<string>"), ","), lit("")
        ).alias("items"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with the site template removed."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linked by Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n, 4)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row is in the held-out fold, using the CRC-32 of its ID. Null IDs are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(True)
    )
