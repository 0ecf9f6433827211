"""Near-duplicate detection based on the Jaccard similarity of word n-gram sets.

Identical sets are deduplicated first. Chosen Path search then generates candidate clusters, which ``tiles``
verifies against the full sets to rule out false positives. Classes are the connected components of the links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wakeline.llm.batches import prepare_for_python_workers, map_texts
from wakeline.llm.chosen_path import ChosenPathSearch, candidate_clusters
from wakeline.llm.documents import doc_key, id_order, filter_kept_rows
from wakeline.llm.shingles import shingle_set, minhash_signature
from wakeline.llm.tiles import assign_home_clusters, compute_verified_links
from wakeline.operators.graph import connected_components
from wakeline.operators.skew import broadcast_if_small, join_broadcast_or_salted
from wakeline.workspace import frees_scratch, materialize, materialize_narrow


def _sketch_documents(
    docs: DataFrame, search: ChosenPathSearch, width: int
) -> DataFrame:
    def sketch_text(text: str) -> tuple:
        shingles = shingle_set(text, width)
        if not len(shingles):
            return None, 0, None, None
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            *search.enter(minhash_signature(shingles)),
        )

    schema = "digest binary, size bigint, sketch binary, paths array<bigint>"
    sketches = map_texts(docs.select(doc_key(), "text"), sketch_text, schema)
    return sketches.withColumn("row_no", F.monotonically_increasing_id())


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with ``n_rows`` and its ``first`` row, whose number is the ``set_id``."""
    first_row = F.min(F.struct(id_order().alias("id"), "row_no")).alias("first")
    sets = (
        sketches.where("size > 0")
        .groupBy("digest", "size")
        .agg(first_row, F.count("*").alias("n_rows"))
    )
    return sets.withColumn("set_id", F.col("first.row_no"))


def _select_representative_rows(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Select one row per set. Anti-joining against only the duplicates avoids shuffling the wide sketches."""
    duplicates = join_broadcast_or_salted(
        sketches,
        sets.where("n_rows > 1").select("digest", "set_id"),
        ["digest"],
        ["row_no"],
    )
    rows_to_drop = materialize(duplicates.where("row_no != set_id").select("row_no"))
    return sketches.join(
        broadcast_if_small(rows_to_drop), "row_no", "anti"
    ).withColumnRenamed("row_no", "set_id")


def _build_candidates(
    docs: DataFrame, sets: DataFrame, clusters: DataFrame
) -> DataFrame:
    keyed_sets = sets.select("set_id", "size", "n_rows", "first.id.doc_key")
    candidate_sets = materialize_narrow(
        assign_home_clusters(clusters).join(keyed_sets, "set_id")
    )
    texts = docs.select(doc_key(), "text").join(
        broadcast_if_small(candidate_sets), "doc_key"
    )
    return prepare_for_python_workers(texts).drop("doc_key").dropDuplicates(["set_id"])


def _classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links``, and the class representative's id and row number per set with linked rows."""
    components = connected_components(links.selectExpr("set_id AS a", "connected AS b"))
    linked_sets = (
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, F.expr("set_id = node"))
    )
    class_members = materialize_narrow(
        sets.join(linked_sets, "set_id", "left")
        .selectExpr(
            "digest",
            "first",
            "n_rows - 1 + nvl(n_links, 0) AS n_links",
            "nvl(component, set_id) AS class",
        )
        .where("n_links > 0")
    )
    representatives = class_members.groupBy("class").agg(F.min("first").alias("head"))
    return join_broadcast_or_salted(
        class_members, representatives, ["class"], ["digest"]
    ).selectExpr(
        "digest",
        "n_links",
        "head.id.doc_key.doc_id AS head_id",
        "head.row_no AS head_no",
    )


@frees_scratch
def find_near_copies(
    docs: DataFrame, search: ChosenPathSearch = ChosenPathSearch(), width: int = 5
) -> DataFrame:
    """Link rows whose sets of ``width``-word shingles meet the search's Jaccard threshold (0.8 by default).

    For every row, returns ``doc_id``, ``n_links`` (the number of other rows linked to it), ``class_id`` (the smallest
    id in its connected component, nulls last), ``kept`` (true for one row per class, with that id) and ``doc_key``.
    Text is lower-cased and split on ASCII whitespace, and a text with fewer than ``width`` words is a single
    shingle. Null and empty texts have no links. Duplicate rows are treated like any other match. Empty input
    produces empty output.
    """
    sketches = materialize(_sketch_documents(docs, search, width))
    sets = materialize_narrow(_distinct_sets(sketches))
    clusters = candidate_clusters(_select_representative_rows(sketches, sets), search)
    links = compute_verified_links(
        materialize(_build_candidates(docs, sets, clusters)),
        clusters,
        search.threshold,
        width,
    )
    with_classes = join_broadcast_or_salted(
        sketches,
        materialize(_classes(sets, materialize_narrow(links))),
        ["digest"],
        ["row_no"],
        "left",
    )
    return materialize(
        with_classes.selectExpr(
            "doc_key.doc_id",
            "coalesce(head_id, doc_key.doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(head_no = row_no, true) AS kept",
            "doc_key",
        )
    )


@frees_scratch
def drop_near_copies(
    docs: DataFrame, search: ChosenPathSearch = ChosenPathSearch(), width: int = 5
) -> DataFrame:
    """Remove near-duplicate documents using ``find_near_copies``, preserving all columns."""
    return filter_kept_rows(docs, find_near_copies(docs, search, width))
