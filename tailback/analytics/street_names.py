"""Canonicalize street names so that per-street metrics are not split across spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    lower,
    right,
    sequence,
    struct,
    substr,
)

from tailback.functions.columns import fingerprint, all_not_null
from tailback.functions.text import normalize_name
from tailback.operators.graphs import with_component
from tailback.operators.groups import lookup_join, with_group_aggregates
from tailback.operators.skew import repartition_across_cores
from tailback.schemas import COMMUNE, STREET
from tailback.session import materialize

_MIN_SEGMENT_LENGTH = 128


def count_street_names(jams: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count the occurrences of each street name spelling per commune."""
    names = jams.select(*STREET).union(alerts.select(*STREET))
    return (
        names.filter(all_not_null(*COMMUNE) & (col("streetname") != ""))
        .groupBy(*STREET)
        .agg(count("*").alias("uses"))
    )


def spelling_variants(names: DataFrame) -> DataFrame:
    """Map spellings that differ only in case, accents or spacing to the most frequent variant."""
    normalized = materialize(
        names.withColumn("folded", normalize_name("streetname"))
    ).filter(col("folded") != "")
    grouped = with_group_aggregates(
        normalized,
        [*COMMUNE, "folded"],
        count("*").alias("spellings"),
        _most_frequent_name().alias("canonical"),
    )
    return grouped.select(*STREET, "folded", "uses", "spellings", "canonical")


def resolve_misspellings(names: DataFrame) -> DataFrame:
    """Map each name to the most frequent spelling in its connected component.

    Names in the same commune are connected if their case-insensitive edit distance is at most 1.
    """
    names = names.withColumn("lower", lower("streetname"))
    names = materialize(names.withColumn("node", fingerprint(*COMMUNE, "lower")))
    grouped = with_group_aggregates(
        materialize(
            with_component(
                names,
                _single_edit_edges(names.select(*COMMUNE, "lower", "node").distinct()),
            )
        ),
        ["component"],
        count("*").alias("group_size"),
        _most_frequent_name().alias("resolved_name"),
    )
    return grouped.select(*STREET, "uses", "group_size", "resolved_name")


def _single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all names at edit distance 1, without pairwise comparison.

    Generate every single-character deletion variant of each segment. A variant equal to another segment with
    the same context indicates a deletion. Segments that share a variant at the same position differ by a
    substitution. These form a clique, so linking each to one hub gives the same components as linking all pairs.
    """
    segments = materialize(_segments_with_shared_context(names))
    position = col("position")
    variant = concat(
        substr("piece", lit(1), position - 1), substr("piece", position + 1)
    )
    deletion_variants = materialize(
        repartition_across_cores(segments, "node", "context")
        .withColumn("position", explode(sequence(lit(1), length("piece"))))
        .select(
            col("node").alias("source"),
            "position",
            fingerprint("context", variant).alias("rest"),
        )
    )
    original_segments = segments.select(
        fingerprint("context", "piece").alias("rest"), col("node").alias("target")
    )
    deletion_edges = lookup_join(deletion_variants, original_segments, ["rest"]).select(
        "source", "target"
    )
    hubs = (
        deletion_variants.groupBy("rest", "position")
        .agg(count("*").alias("names"), F.min("source").alias("target"))
        .filter(col("names") > 1)
    )
    return (
        lookup_join(deletion_variants, hubs, ["rest", "position"])
        .select("source", "target")
        .union(deletion_edges)
    )


def _segments_with_shared_context(names: DataFrame) -> DataFrame:
    """Return the name segments whose ``context`` (commune, prefix and suffix) is shared with another name.

    Generating deletion variants is quadratic in length, so long names are split first; a short name is a single
    segment. An edit changes only one segment. To align with shorter names, each name is also split as if it
    were one character shorter, with the extra character included in the segment.
    """
    split_length = col("size")
    segment_width = col("width")
    prefix_length = col("head")
    suffix_length = greatest(split_length - prefix_length - segment_width, lit(0))
    context = fingerprint(
        *COMMUNE, left("lower", prefix_length), right("lower", suffix_length)
    )
    segment = substr(
        "lower", prefix_length + 1, col("length") - prefix_length - suffix_length
    )
    segments = (
        names.withColumn("length", length("lower"))
        .withColumn(
            "size", explode(array("length", greatest(col("length") - 1, lit(1))))
        )
        .withColumn(
            "width",
            greatest(F.pow(split_length, 2 / 3).cast("int"), lit(_MIN_SEGMENT_LENGTH)),
        )
        .withColumn("head", explode(sequence(lit(0), split_length - 1, segment_width)))
        .select("node", context.alias("context"), segment.alias("piece"))
        .distinct()
    )
    return (
        with_group_aggregates(segments, ["context"], count("*").alias("names"))
        .filter("names > 1")
        .drop("names")
    )


def _most_frequent_name() -> Column:
    return F.min(struct(-col("uses"), "streetname"))["streetname"]
