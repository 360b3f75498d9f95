"""Fuzzy matching of strings at an edit distance of one code point, without pairwise comparison.

Two strings differ by a substitution if they are equal after deleting the same position from both, and by
an insertion if deleting one position from the longer gives the shorter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import remove_char_at
from tillhouse.operators.components import build_edges_by_shared_key
from tillhouse.operators.joins import join_lookup
from tillhouse.scratch import materialize, measure


def build_one_edit_edges(texts_df: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs at edit distance one.

    ``texts_df`` has one row per distinct ``text``, each with a unique ``node``. Deletion variants are first
    shuffled as hashes. Only the few that share a hash are rebuilt and compared as strings, which keeps the
    shuffle linear in the length of the texts and the result exact.
    """
    positions_df = texts_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.length("text"))).alias("position")
    )
    variant = remove_char_at("text", F.col("position"))

    # Deleting either of two equal adjacent characters gives the same variant, which must not count as a match.
    repeats_previous = F.expr(
        "position > 1 AND substr(text, position, 1) = substr(text, position - 1, 1)"
    )
    hashed_df = positions_df.select(
        "node",
        "position",
        F.xxhash64(variant).alias("form_hash"),
        repeats_previous.alias("repeat"),
    )
    shared_hashes_df = (
        hashed_df.filter("NOT repeat")
        .groupBy("form_hash")
        .count()
        .filter("count > 1")
        .select("form_hash")
    )
    matched_df = join_lookup(
        hashed_df.drop("repeat"),
        measure(shared_hashes_df),
        ["form_hash"],
        spread_by=["node"],
        how="left_semi",
    )
    candidates_df = materialize(
        matched_df.join(texts_df, "node").select(
            "node", variant.alias("form"), "position"
        )
    )

    deletions_df = candidates_df.filter("position > 0")
    originals = measure(
        candidates_df.filter("position = 0").selectExpr("form", "node AS a")
    )
    insertion_edges_df = join_lookup(
        deletions_df, originals, ["form"], spread_by=["node"], how="inner"
    ).selectExpr("a", "node AS b")
    return insertion_edges_df.unionByName(
        build_edges_by_shared_key(deletions_df, ["form", "position"])
    )
