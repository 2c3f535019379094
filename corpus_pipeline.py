"""Five-stage pipeline that turns raw documents into training sequences. Each stage reads the previous one's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. Documents with
null or empty text pass through every stage, and every stage handles an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from tailback.llm.decontamination import ContaminationSearch
from tailback.llm.documents import exclude_documents
from tailback.llm.jaccard import JaccardJoin
from tailback.llm.packing import pack_documents
from tailback.llm.queries import (
    MAX_TOXICITY,
    default_tokenizer_file,
    moderation_chain,
    read_corpus_table,
)
from tailback.llm.substrings import remove_repeated_substrings
from tailback.llm.tasks import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``."""
    toxicity = moderation_chain(spark, sf_dir).probabilities("text")["toxic"]
    return docs.filter((toxicity <= MAX_TOXICITY) | (coalesce("text", lit("")) == ""))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicates (5-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).one_per_component()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 or more words found in an earlier document, and drop documents this leaves empty."""
    deduplicated = remove_repeated_substrings(docs, min_words=50)
    is_unchanged = col("n_removed") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return (
        deduplicated.filter(is_unchanged | (col("n_removed") < col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the ``benchmark`` table."""
    return exclude_documents(
        docs,
        ContaminationSearch().find(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 1,024-token sequences, returning the chunks with their ids and positions."""
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
