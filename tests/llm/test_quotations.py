"""Check that quotes resolve to their source messages. All chat turns are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from loantide.llm.quotations import collect_conversations, thread_messages
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import random_words, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"

LONG = "\n".join(f"Line {i} of many." for i in range(20_000))

THREADS = [
    (
        1,
        0,
        "user",
        "The kettle leaks. It drips from the base, and only when it is hot.\nAny ideas?",
    ),
    (
        1,
        1,
        "assistant",
        "Today Sam wrote:\n\n> it DRIPS from the base and only\n> when it is hot\n\nCheck the seal.",
    ),
    (1, 2, "user", "> Any ideas?\r\n\r\nBuy a new one."),
    (
        1,
        3,
        "user",
        ">> Any ideas?\n>\n> Check the seal.\nThe seal was torn.\n> Never said by anyone.\nThanks.",
    ),
    (1, 4, "assistant", "  Glad to hear it: 2 > 1.\n"),
    (2, 0, "user", "> Check the seal.\nQuoted from another conversation."),
    (2, 1, "assistant", "```\n>>> 1 + 1\n```\n> From a later turn.\nSee above."),
    (2, 2, None, "From a later turn."),
    (3, 5, "user", None),
    (3, 5, "user", None),
    (3, 6, "user", ""),
    (3, 6, "assistant", "Yes."),
    (3, 7, "user", "Yes."),
    (3, 8, "user", LONG),
    (3, 9, "user", "> Yes."),
    (3, 10, "user", "> Line 19999 of many.\nThe end."),
    (3, None, "user", "> Yes.\nNo turn."),
    (None, 0, "user", "No conversation."),
]

UNQUOTED_TEXTS = [
    "~~~\n>>> 1 + 1\n~~~",
    "- Try this:\n  ```python\n  >>> 1 + 1\n  ```",
    "1. ```\n   > prompt\n   ```",
    "````\n```\n> inner\n~~~~\n        ````\n> still code\n`````",
    "I tested all three and only B works, contrary to what Sam wrote:",
    "On reflection I agree with what Sam wrote:",
    "Keep values\n>= 5 only\n>>= is bind",
    "```x``` is inline code.",
]

ATTRIBUTIONS = [
    "sam42 wrote:",
    "On Mon, 3 Jan 2022 at 10:15 pm, Sam Q. Lee <sam@example.org> wrote:",
    "Sam writes:",
]


def reference_parse_quotes(text):
    """Return the quote level and body of each line, excluding attribution lines."""
    lines, fence, indent = [], None, 0
    for line in text.split("\n"):
        stripped = line.strip().removeprefix("1. ")
        marker = stripped[: len(stripped) - len(stripped.lstrip(stripped[:1]))]
        if fence:
            closes_fence = (
                line.strip() == marker
                and marker.startswith(fence)
                and line.index(marker) <= indent + 3
            )
            fence = None if closes_fence else fence
        elif (
            marker.startswith("~~~")
            or marker.startswith("```")
            and "`" not in stripped[len(marker) :]
        ):
            fence, indent = marker, line.index(marker)
        elif marker.startswith(">") and not stripped.startswith(f"{marker}="):
            body = line.lstrip("> ")
            if lines and lines[-1] in [
                (0, attribution) for attribution in ATTRIBUTIONS
            ]:
                lines.pop()
            lines.append((line.removesuffix(body).count(">"), body))
            continue
        lines.append((0, line))
    return lines


def reference_resolve_thread(texts):
    """Yield the expected ``(turn, text, quotes, reply_to)`` for each message in a conversation."""
    latest_turn_by_passage = {}
    for turn, text in enumerate(texts):
        lines, passages = reference_parse_quotes(text), {}
        for level in sorted({level for level, _ in lines}):
            level_text = "\n".join(
                body if line_level == level else "" for line_level, body in lines
            )
            segments = level_text.split("\n") + re.split(
                r"(?<=[.!?])\s+|\n *\n", level_text
            )
            passages[level] = {
                " ".join(re.findall(r"[^\W_]+", segment.lower()))
                for segment in segments
            } - {""}
        unquoted_passages = passages.pop(0, ())
        quotes = []
        for level, quoted_passages in passages.items():
            votes = sum(
                (
                    Counter({latest_turn_by_passage[passage]: len(passage)})
                    for passage in quoted_passages & latest_turn_by_passage.keys()
                ),
                Counter(),
            )
            quotes += (
                [(level, max(votes, key=lambda source: (votes[source], source)))]
                if votes
                else []
            )
        unquoted_text = (
            "\n".join(body for level, body in lines if not level).strip("\n")
            if passages
            else text
        )
        yield turn, unquoted_text, quotes, (
            quotes[0][1] if quotes else turn - 1 if turn else None
        )
        latest_turn_by_passage |= dict.fromkeys(unquoted_passages, turn)


@pytest.fixture(scope="module")
def threaded(spark):
    return thread_messages(
        with_clashing_columns(
            make_df(spark, SCHEMA, THREADS), "lines", "depth", "block"
        )
    )


def test_resolves_rewrapped_partial_and_nested_quotes(threaded):
    assert collect_tuples(
        threaded.filter("conv_id = 1"),
        "position",
        "turn",
        "reply_to",
        "depth",
        "quotes",
        "text",
    ) == [
        (0, 0, None, 0, [], THREADS[0][3]),
        (1, 1, 0, 1, [(1, 0)], "Check the seal."),
        (2, 3, 1, 2, [(1, 1), (2, 0)], "The seal was torn.\nThanks."),
        (3, 4, 3, 3, [], THREADS[4][3]),
        (4, 2, 0, 1, [(1, 0)], "Buy a new one."),
    ]


def test_quotes_only_match_earlier_turns_in_conversation_and_code_is_preserved(
    threaded,
):
    assert collect_tuples(
        threaded.filter("conv_id = 2"), "turn", "reply_to", "quotes", "text"
    ) == [
        (0, None, [], "Quoted from another conversation."),
        (1, 0, [], "```\n>>> 1 + 1\n```\nSee above."),
        (2, 1, [], "From a later turn."),
    ]


def test_quote_like_text_is_preserved_and_does_not_mask_real_quotes(spark):
    rows = []
    for conv_id, prefix in enumerate(UNQUOTED_TEXTS + ATTRIBUTIONS):
        rows += [
            (conv_id, turn, "user", text)
            for turn, text in enumerate(["First.", "Second.", f"{prefix}\n> First."])
        ]
    result = collect_tuples(
        thread_messages(make_df(spark, SCHEMA, rows)).filter("turn = 2"),
        "conv_id",
        "text",
        "reply_to",
    )
    assert result == [
        (conv_id, prefix, 0)
        for conv_id, prefix in enumerate(UNQUOTED_TEXTS + [""] * len(ATTRIBUTIONS))
    ]


def test_random_threads_match_reference(spark):
    rng, rows, expected = Random(16), [], []
    for conv_id in range(60):
        sentences = [
            " ".join(random_words(rng, rng.randrange(1, 6))) + rng.choice(".?")
            for _ in range(8)
        ]

        def make_random_block():
            body = " ".join(rng.choices(sentences, k=rng.randrange(3)))
            quote = rng.choice(["> ", ">", " >> ", "> > > "]) + body.upper()
            attributed_quote = f"{rng.choice(ATTRIBUTIONS)}\n{quote}"
            return rng.choices(
                [body, quote, attributed_quote, rng.choice(UNQUOTED_TEXTS), "```"],
                [6, 5, 2, 3, 1],
            )[0]

        texts = [
            "\n".join(make_random_block() for _ in range(rng.randrange(1, 7)))
            for _ in range(6)
        ]
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
        expected += [(conv_id, *message) for message in reference_resolve_thread(texts)]
    threaded_df = thread_messages(make_df(spark, SCHEMA, rows))
    assert (
        collect_tuples(threaded_df, "conv_id", "turn", "text", "quotes", "reply_to")
        == expected
    )


def test_handles_edge_case_rows(threaded):
    assert collect_tuples(
        threaded.filter("conv_id = 3 OR conv_id IS NULL"),
        "turn",
        "position",
        "reply_to",
        "text",
    ) == [
        (None, None, None, "No turn."),
        (0, None, None, "No conversation."),
        (5, 0, None, None),
        (6, 1, 5, ""),
        (6, 1, 5, "Yes."),
        (7, 2, 6, "Yes."),
        (8, 3, 7, LONG),
        (9, 5, 7, ""),
        (10, 4, 8, "The end."),
    ]


def test_duplicate_rows_are_removed_and_do_not_affect_reply_resolution(spark):
    source_rows = [
        (1, 0, "user", "A rather long opening question."),
        (1, 1, "user", "Short."),
        (1, 2, "user", "Other."),
    ]
    duplicate_rows = [
        (1, 3, "user", "> Short.\nAgreed."),
        (None, None, "user", "> Short.\nLost."),
    ]
    distinct_rows = [
        (1, 3, "user", "> A rather long opening question.\nAgreed."),
        (1, 4, None, "x"),
        (1, 4, "x", None),
    ]
    threaded_df = thread_messages(
        make_df(
            spark, SCHEMA, source_rows + 500 * duplicate_rows + distinct_rows
        ).repartition(4)
    )
    assert collect_tuples(
        threaded_df.filter("turn IS NULL OR turn > 2"),
        "turn",
        "reply_to",
        "role",
        "text",
    ) == [
        (None, None, "user", "Lost."),
        (3, 0, "user", "Agreed."),
        (3, 0, "user", "Agreed."),
        (4, 3, None, "x"),
        (4, 3, "x", None),
    ]


def test_collect_conversations_limits_turns_per_part(threaded):
    parts_df = collect_conversations(threaded, part_turns=3).selectExpr(
        "conv_id", "part", "messages.turn"
    )
    assert collect_tuples(parts_df.filter("conv_id = 1 OR part IS NULL")) == [
        (None, None, [0]),
        (1, 0, [0, 1, 3]),
        (1, 1, [4, 2]),
        (3, None, [None]),
    ]


def test_reconstructs_large_reply_tree_in_depth_first_order(spark):
    rng = Random(15)
    turns = sorted(rng.sample(range(-5000, 40_000), 500))
    texts = {turn: " ".join(random_words(rng, 8)) for turn in turns}
    parents = {
        turns[n]: turns[rng.choice([0, n - 1, rng.randrange(n)])]
        for n in range(1, len(turns))
    }
    replies = defaultdict(list)
    for turn, parent in parents.items():
        replies[parent].append(turn)

    def walk(turn, depth):
        yield turn, parents.get(turn), depth, texts[turn]
        for reply in replies[turn]:
            yield from walk(reply, depth + 1)

    rows = [
        (1, turn, "user", f"> {texts.get(parents.get(turn), '')}\n{texts[turn]}")
        for turn in turns
    ]
    result = collect_tuples(
        thread_messages(make_df(spark, SCHEMA, rows)),
        "position",
        "turn",
        "reply_to",
        "depth",
        "text",
    )
    assert result == [
        (position, *message) for position, message in enumerate(walk(turns[0], 0))
    ]


def test_handles_empty_input(spark):
    assert (
        collect_conversations(thread_messages(make_df(spark, SCHEMA, []))).collect()
        == []
    )
