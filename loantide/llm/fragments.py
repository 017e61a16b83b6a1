"""A monoid for merging the token alignments of byte ranges into the alignment of the full text.

A *shared boundary* is a byte offset where both tokenizers end a token. A fragment holds the tokens ending in one range:

- ``prefix_a`` and ``prefix_b``: tokens up to the first shared boundary. Their group may have started in an earlier
  range, so it is still open;
- ``closed``: the complete groups between the first and last shared boundaries;
- ``suffix_a`` and ``suffix_b``: tokens after the last shared boundary, or all tokens if there is none.

Each id is serialised with its trailing delimiter, as in ``a1,a2|b1;a3|b2,b3;``, so merging only needs concatenation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = ("prefix_a", "prefix_b", "closed", "suffix_a", "suffix_b")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")

FRAGMENT_TYPE = f"struct<{', '.join([*(f'{part}: string' for part in PARTS), *(f'{n}: long' for n in COUNTS)])}>"


def empty_fragment() -> Column:
    """Return the identity element of ``compose``."""
    return F.struct(*(F.lit("") for _ in PARTS), *(F.lit(0) for _ in COUNTS)).cast(
        FRAGMENT_TYPE
    )


def compose(left: Column, right: Column) -> Column:
    """Merge the fragments of two adjacent ranges. The operation is associative, so merges can be grouped freely."""
    left_has_boundary = left["n_groups"] > 0
    right_has_boundary = right["n_groups"] > 0
    middle = {
        side: F.concat(left[f"suffix_{side}"], right[f"prefix_{side}"]) for side in "ab"
    }
    merged = F.concat(left["closed"], middle["a"], middle["b"], right["closed"])
    fields = {
        "closed": F.when(~right_has_boundary, left["closed"])
        .when(~left_has_boundary, right["closed"])
        .otherwise(merged)
    }
    for side in "ab":
        prefix = f"prefix_{side}"
        suffix = f"suffix_{side}"
        fields[prefix] = F.when(
            left_has_boundary | ~right_has_boundary, left[prefix]
        ).otherwise(middle[side])
        fields[suffix] = F.when(right_has_boundary, right[suffix]).otherwise(
            F.concat(left[suffix], right[suffix])
        )
    fields |= {count: left[count] + right[count] for count in COUNTS}
    return F.struct(*(fields[name].alias(name) for name in (*PARTS, *COUNTS)))


def reduce_tree(
    fragments: DataFrame, keys: list[str], fan_in: int, height: int
) -> DataFrame:
    """Tree-reduce up to ``fan_in ** height`` rows (zero-based ``chunk``, ``fragment``) per text into one fragment.

    Each level is one shuffle that merges ``fan_in`` adjacent fragments, so a single text is spread across many tasks.
    """
    for _ in range(height):
        children = F.sort_array(F.collect_list(F.struct("chunk", "fragment")))[
            "fragment"
        ]
        nodes = fragments.groupBy(*keys, F.floor(F.col("chunk") / fan_in).alias("node"))
        fragments = nodes.agg(F.aggregate(children, empty_fragment(), compose)).toDF(
            *keys, "chunk", "fragment"
        )
    return fragments.select(*keys, "fragment")


def finalize_groups(fragment: Column) -> Column:
    """Return the serialised groups of a full text, whose start closes the prefix and whose end is a shared boundary."""
    return F.rtrim(
        F.concat(fragment["prefix_a"], fragment["prefix_b"], fragment["closed"]),
        F.lit(";"),
    )


def parse_token_groups(groups: Column) -> Column:
    """Parse serialised groups into an array of structs whose token ids ``a`` and ``b`` cover the same bytes."""

    def parse_group(group: Column) -> Column:
        token_ids = (
            F.split(F.substring_index(group, "|", end), ",").cast("array<int>")
            for end in (1, -1)
        )
        return F.struct(*(ids.alias(side) for side, ids in zip("ab", token_ids)))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)
