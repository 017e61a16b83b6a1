"""Convert threads of messages that quote each other into clean conversations in reply order.

Quoted lines start with one ``>`` per nesting level. Their sentences are normalised, hashed and joined to their source
messages to find each message's parent. Only built-in Spark expressions are used, and no step loads a whole
conversation into one task. Linking and ordering shuffle only digests; each text is shuffled once, with quotes removed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.llm.lineage import Scratch, materialize

_TURN_KEYS = ["conv_id", "turn"]

# ``variant`` is a hash of role and text that distinguishes different rows of the same turn.
_MESSAGE_KEYS = [*_TURN_KEYS, "variant"]

# A window partition covers at most 2**_BLOCK_BITS turns of a conversation.
_BLOCK_BITS = 12

# Markers directly followed by an equals sign are a comparison operator, not a quote.
_QUOTE_MARKS = r"[ \t]{0,3}(?:>++(?!=)[ \t]*+)++"

# An attribution line precedes a quote and contains only an optional date, an author and "wrote:" or "writes:".
_DATE = r"(?:On|At)(?: (?:\p{Lu}\p{L}*+|[+-]?\d[\w:/.-]*+|at|[ap]m),?){1,10} "
_NAME = r"(?:[^\s@]++@\S++|\p{Lu}\.|\p{Lu}[\p{L}'-]*+)"
_AUTHOR = rf"(?:[\w@-]++|{_NAME}(?: {_NAME}){{0,3}})"
_ATTRIBUTION = (
    rf"(?:{_DATE})?{_AUTHOR} (?:wrote|writes):[ \t\r]*+\n(?=[\r\n]*+{_QUOTE_MARKS})"
)

# A code fence is closed by at least as many of the same character, alone on a line that isn't indented much further.
_OPENING_FENCE = r"(?<indent>[ \t]*+)(?:(?:[-*+]|\d++[.)])[ \t]++(?<listed>))?(?:(?<ticks>`{3,}+)[^`\n]*+|(?<tildes>~{3,}+).*+)$"
_CLOSING_FENCE = r"(?:\k<listed>[ \t]*+|\k<indent>?[ \t]{0,3})(?:\k<ticks>`*+|\k<tildes>~*+)[ \t\r]*+$"
_FENCED = rf"{_OPENING_FENCE}(?s:.*?)(?:\n{_CLOSING_FENCE}|(?=\n\z))"

_LINE = rf"(?md)\G(?:{_ATTRIBUTION})?({_FENCED}|.*+)\n"
_SENTENCE_END = r"(?<=[.!?])\s++|\n[ \t\r]*+\n"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to its parent and strip its quotes.

    A quoted sentence or line is matched to the latest earlier turn in the conversation that contains it unquoted,
    ignoring case, punctuation and line wrapping. Each quote level's source is the turn matching the most quoted text,
    with ties going to the later turn. In addition to the four input columns, the result has:

    - ``quotes``: the ``level`` and source ``turn`` of each matched quote level;
    - ``reply_to``: the source of the outermost matched level, or else the previous turn; null for the first turn;
    - ``depth`` in the reply tree, and the zero-based ``position`` in reply order: a depth-first preorder traversal
      that visits the oldest replies first.

    Quoted lines, matched or not, are removed from ``text``, along with a preceding attribution line that gives only
    the author and an optional date. Fenced code and lines starting with ``>=`` are not quotes, and a text without
    quotes is unchanged. Null texts and roles stay null. Rows are deduplicated, and distinct rows of the same turn
    share its links and position. Rows with a null ``conv_id`` or ``turn`` are cleaned but get no links or position.
    Other columns are ignored, and empty input yields empty output. Each message must fit in a single task's memory.
    """
    messages = messages.select(
        "conv_id", F.col("turn").cast("long"), "role", F.col("text").cast("string")
    )
    messages = messages.withColumn(
        "variant", F.xxhash64("role", F.isnull("text"), "text")
    )
    with Scratch(messages.sparkSession) as scratch:
        lines = messages.select(
            "*", F.explode(F.array(_parse_lines(F.col("text")))).alias("lines")
        )
        parsed = scratch.save(
            lines.select(
                *_MESSAGE_KEYS,
                "role",
                _strip_quotes().alias("text"),
                _extract_passages().alias("passages"),
            )
        )
        keyed_rows = parsed.dropna(subset=_TURN_KEYS)
        turns = _with_latest_prior_turn(
            keyed_rows.select(_TURN_KEYS).distinct(),
            ["conv_id"],
            F.lit(True),
            "previous",
        )
        replies = scratch.save(
            turns.join(_find_quote_sources(keyed_rows), _TURN_KEYS, "left").select(
                *_TURN_KEYS,
                "quotes",
                F.coalesce(F.get("quotes", 0)["turn"], "previous").alias("reply_to"),
            )
        )
        links = (
            keyed_rows.select(_MESSAGE_KEYS)
            .distinct()
            .join(replies, _TURN_KEYS)
            .join(_compute_reply_order(replies, scratch), _TURN_KEYS)
        )
        # Deduplicate and join on the same keys so that both share one shuffle.
        threaded = keyed_rows.dropDuplicates(_MESSAGE_KEYS).join(
            links, _MESSAGE_KEYS, "left"
        )
        null_key_rows = parsed.filter("conv_id IS NULL OR turn IS NULL").dropDuplicates(
            _MESSAGE_KEYS
        )
        threaded = threaded.unionByName(null_key_rows, allowMissingColumns=True)
        quotes = F.coalesce("quotes", F.array()).alias("quotes")
        return materialize(
            threaded.select(
                *_TURN_KEYS, "role", "text", quotes, "reply_to", "depth", "position"
            )
        )


def collect_conversations(threaded: DataFrame, part_turns: int = 256) -> DataFrame:
    """Group the output of ``thread_messages`` by ``conv_id`` and ``part``, with ``messages`` in reply order.

    Conversations longer than ``part_turns`` turns are split into multiple parts. A message with a null position gets
    its own row, with a null ``part``.
    """
    message = F.struct("position", "turn", "reply_to", "depth", "role", "text")
    part = F.floor(F.col("position") / part_turns).alias("part")
    grouped = threaded.filter("position IS NOT NULL").groupBy("conv_id", part)
    unthreaded = threaded.filter("position IS NULL").select(
        "conv_id", part, F.array(message)
    )
    return grouped.agg(F.sort_array(F.collect_list(message)).alias("messages")).union(
        unthreaded
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into a quote ``level`` and ``body``, skipping attributions. A fenced block counts as one line."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, f"^{_QUOTE_MARKS}", 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, f"^{_QUOTE_MARKS}", "").alias("body"),
        )

    return F.transform(
        F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(_LINE), 1), parse_line
    )


def _strip_quotes() -> Column:
    unquoted_text = F.array_join(
        F.filter("lines", lambda line: line["level"] == 0)["body"], "\n"
    )
    return F.when(
        F.array_max("lines.level") > 0, F.btrim(unquoted_text, F.lit("\r\n"))
    ).otherwise(F.col("text"))


def _extract_passages() -> Column:
    """Return the ``level``, ``digest`` and ``size`` of each distinct line and sentence in a message."""

    def normalise(passage: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{M}\p{N}]++", " "))

    def extract_at_level(level: Column) -> Column:
        def fingerprint(passage: Column) -> Column:
            return F.struct(
                level.alias("level"),
                F.xxhash64(passage).alias("digest"),
                F.length(passage).alias("size"),
            )

        text = F.array_join(
            F.transform(
                "lines", lambda line: F.when(line["level"] == level, line["body"])
            ),
            "\n",
            "",
        )
        passages = F.transform(
            F.array_union(F.split(text, "\n"), F.split(text, _SENTENCE_END)), normalise
        )
        return F.transform(F.array_remove(F.array_distinct(passages), ""), fingerprint)

    return F.flatten(F.transform(F.array_distinct("lines.level"), extract_at_level))


def _find_quote_sources(parsed: DataFrame) -> DataFrame:
    passages = parsed.dropDuplicates(_MESSAGE_KEYS).select(
        *_TURN_KEYS, F.inline("passages")
    )
    return (
        _with_latest_prior_turn(
            passages, ["conv_id", "digest"], F.col("level") == 0, "source"
        )
        .filter("level > 0 AND source IS NOT NULL")
        .groupBy(*_TURN_KEYS, "level", "source")
        .agg(F.sum("size").alias("size"))
        .groupBy(*_TURN_KEYS, "level")
        .agg(F.max_by("source", F.struct("size", "source")).alias("source"))
        .groupBy(_TURN_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("level", F.col("source").alias("turn")))
            ).alias("quotes")
        )
    )


def _with_latest_prior_turn(
    df: DataFrame, keys: Sequence[str], is_eligible: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the latest earlier turn among rows with the same ``keys`` that satisfy ``is_eligible``.

    Searches the row's own block of turns first, then falls back to earlier blocks.
    """
    df = df.withColumns(
        {
            "block": F.shiftright("turn", _BLOCK_BITS),
            "offer": F.when(is_eligible, F.col("turn")),
        }
    )

    def max_prior_turn(partition_cols: list[str], *order_cols: str) -> Column:
        preceding = (
            Window.partitionBy(partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("offer").over(preceding)

    blocks = df.groupBy(*keys, "block").agg(F.max("offer").alias("offer"))
    prior_block_max = blocks.select(
        *keys, "block", max_prior_turn([*keys], "block").alias("carried")
    ).filter("carried IS NOT NULL")
    joined = df.join(prior_block_max, [*keys, "block"], "left")
    prior_turn = F.coalesce(
        max_prior_turn([*keys, "block"], "turn", "offer"), "carried"
    )
    return joined.withColumn(output_col, prior_turn).drop("block", "offer", "carried")


def _compute_reply_order(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each turn's ``position`` and ``depth`` as prefix sums over an Euler tour of the reply tree.

    Each step of the tour points to its predecessor in ``before``. Pointer jumping doubles the summed range on every
    iteration, so a conversation of n turns needs O(log n) iterations and is excluded from later ones once complete.
    """

    def make_step_key(turn_col: str, is_exit: bool) -> Column:
        return F.when(
            F.isnotnull(turn_col),
            F.struct(F.col(turn_col).alias("turn"), F.lit(is_exit).alias("leaving")),
        )

    def make_step(
        key: Column, prev_key: Column, position_delta: int, depth_delta: int
    ) -> Column:
        sums = F.lit(position_delta).cast("long").alias("entered"), F.lit(
            depth_delta
        ).cast("long").alias("depth")
        return F.struct(key.alias("step"), prev_key.alias("before"), *sums)

    last_replies = replies.groupBy("conv_id", "reply_to").agg(
        F.max("turn").alias("last_reply")
    )
    tree = _with_latest_prior_turn(
        replies, ["conv_id", "reply_to"], F.lit(True), "sibling"
    )
    tree = tree.join(
        last_replies.withColumnRenamed("reply_to", "turn"), _TURN_KEYS, "left"
    )
    entry_step = make_step(
        make_step_key("turn", False),
        F.coalesce(make_step_key("sibling", True), make_step_key("reply_to", False)),
        1,
        1,
    )
    exit_step = make_step(
        make_step_key("turn", True),
        F.coalesce(make_step_key("last_reply", True), make_step_key("turn", False)),
        0,
        -1,
    )
    tour = scratch.save(
        tree.select("conv_id", F.inline(F.array(entry_step, exit_step)))
    )
    completed = []

    while not tour.filter("before IS NOT NULL").isEmpty():
        pending = tour.filter("before IS NOT NULL")
        pending = pending.selectExpr(
            "conv_id", "struct(step, entered, depth) AS next", "before AS step"
        )
        # At most one step points to any other. A fully summed step that nothing points to is never referenced again.
        updated = scratch.save(
            tour.join(pending, ["conv_id", "step"], "left")
            .selectExpr(
                "conv_id",
                """stack(2,
                    next.step, before, entered + next.entered, depth + next.depth, false,
                    if(before IS NULL, step, NULL), before, entered, depth, next IS NULL
                ) AS (step, before, entered, depth, retired)""",
            )
            .filter("step IS NOT NULL")
        )
        completed.append(updated.filter("retired").drop("retired"))
        tour = updated.filter("NOT retired").drop("retired")

    entry_steps = reduce(DataFrame.union, completed, tour).filter("NOT step.leaving")
    return entry_steps.selectExpr(
        "conv_id", "step.turn", "entered - 1 AS position", "depth - 1 AS depth"
    )
