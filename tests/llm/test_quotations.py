"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from staycourse.llm.quotations import link_conversations
from staycourse.operators.frames import create_local_df
from tests.comparison import index_by_key
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, generate_words

QUESTION = "Where does the seminar meet? I could not find\nthe room on the map."
ANSWER = "It has moved to the old library."
BOILERPLATE_REPLY = "Could you explain that in more detail?"


def run_link_conversations(spark, rows) -> dict[int, dict]:
    messages_df = create_local_df(
        spark, rows, "message_id bigint, sent_at int, text string"
    )
    extra_columns = {
        name: F.lit(None).cast("string")
        for name in ["role", "depth", "turn", *COLLIDING_COLUMN_NAMES]
    }
    return index_by_key(
        link_conversations(messages_df.withColumns(extra_columns).repartition(3)),
        ["message_id"],
    )


def make_thread(first_id: int, *turns: str) -> list[tuple]:
    """Build a thread of messages sent in ID order, each quoting the previous message in full."""
    rows, quote = [], ""
    for message_id, turn in enumerate(turns, first_id):
        rows.append((message_id, message_id, turn + quote))
        quote = "".join(f"\n> {line}" for line in (turn + quote).split("\n"))
    return rows


def assert_threads_reconstructed(spark, threads) -> None:
    result = run_link_conversations(spark, [row for rows in threads for row in rows])
    assert {
        n: (r["conversation_id"], r["parent_id"], r["depth"]) for n, r in result.items()
    } == {
        row[0]: (rows[0][0], rows[depth - 1][0] if depth else None, depth)
        for rows in threads
        for depth, row in enumerate(rows)
    }


def test_builds_reply_tree_from_nested_rewrapped_and_partial_quotes(spark):
    nested_quote = f"> {ANSWER}\n>\n> Kim wrote:\n> > Where does the seminar meet?"
    result = run_link_conversations(
        spark,
        [
            (40, 1, QUESTION),
            (
                30,
                2,
                f"{ANSWER}\n\nOn Monday, Kim wrote:\n\n> WHERE does the\r\n> seminar meet",
            ),
            (20, 3, f"Sam wrote:\n{nested_quote}\nThank you!"),
            (
                10,
                4,
                ">I could not find the room on the map.\nNor could I.\n> Bye\nIs 3 > 2?",
            ),
            (
                50,
                5,
                "> A message that the archive lost.\n>> Where does the seminar meet?\nYes.",
            ),
            (60, 6, "> Nobody here ever said this.\nShe wrote:\nnothing"),
        ],
    )
    columns = ("conversation_id", "turn", "parent_id", "depth", "text")
    assert {n: tuple(row[c] for c in columns) for n, row in result.items()} == {
        40: (40, 0, None, 0, QUESTION),
        30: (40, 1, 40, 1, ANSWER),
        20: (40, 2, 30, 2, "Thank you!"),
        10: (40, 3, 40, 1, "Nor could I.\nIs 3 > 2?"),
        50: (40, 4, 40, 1, "Yes."),
        60: (60, 0, None, 0, "She wrote:\nnothing"),
    }


def test_treats_unmarked_text_below_divider_as_quoted(spark):
    divider = "\r\n-----Original Message-----\r\nFrom: Kim\r\nSubject: Seminar\r\n\r\n"
    bodies = [QUESTION, ANSWER, "Thank you!\n-- \nSam"]
    result = run_link_conversations(
        spark, [(n, n, divider.join(bodies[n::-1])) for n in range(3)]
    )
    assert [
        (row["parent_id"], row["turn"], row["text"]) for row in result.values()
    ] == [
        (None, 0, bodies[0]),
        (0, 1, bodies[1]),
        (1, 2, bodies[2]),
    ]


def test_long_thread_preserves_order_despite_shared_signature(spark, nothing_is_small):
    signature = (
        "Sent from the reading room of the college library, which closes at nine."
    )
    bodies = [f"{' '.join(generate_words(n, 6))}. {signature}" for n in range(70)]
    rows = [
        (100 - n, n, f"> {bodies[n - 1]}\n{text}" if n else text)
        for n, text in enumerate(bodies)
    ]
    sorted_rows = sorted(
        run_link_conversations(spark, rows).values(), key=lambda row: row["turn"]
    )
    assert [(r["conversation_id"], r["depth"], r["text"]) for r in sorted_rows] == [
        (100, depth, text) for depth, text in enumerate(bodies)
    ]


def test_nested_quotes_disambiguate_duplicate_messages(spark):
    def make_boilerplate_thread(n: int) -> list[tuple]:
        return make_thread(
            n,
            f"This is about essay {n}. When is essay {n} due?",
            BOILERPLATE_REPLY,
            ANSWER,
            "Fine.",
        )

    trimmed_quote = [
        *make_boilerplate_thread(30)[:2],
        (32, 32, f"> {BOILERPLATE_REPLY}\n>> When is essay 30 due?\nIn May."),
    ]
    missing_root = make_boilerplate_thread(40)[1:]
    missing_reply = [row for row in make_boilerplate_thread(50) if row[0] != 51]
    assert_threads_reconstructed(
        spark,
        [
            make_boilerplate_thread(10),
            make_boilerplate_thread(20),
            trimmed_quote,
            missing_root,
            missing_reply,
        ],
    )


def test_duplicate_conversations_are_not_merged(spark, nothing_is_small):
    duplicate_threads = [
        make_thread(n, QUESTION, BOILERPLATE_REPLY, ANSWER) for n in (10, 20, 30)
    ]
    concurrent_threads = [
        [(n, n % 10 or None, text) for n, _, text in rows] for rows in duplicate_threads
    ]
    later_thread = make_thread(40, QUESTION, "Ask at the front desk.")
    first_sentence_thread = make_thread(50, "Where does the seminar meet?", ANSWER)
    assert_threads_reconstructed(
        spark, [*concurrent_threads, later_thread, first_sentence_thread]
    )


def test_links_replies_to_short_messages(spark):
    threads = [
        make_thread(10, "Hi", "Hello, how can I help?"),
        make_thread(20, QUESTION, "Why?", ANSWER, "Yes.", "Good, see you there."),
        make_thread(30, "Any news?", "Yes.", "???", "The marks are out."),
        [
            row
            for row in make_thread(40, "The exam is put off.", "Why?", "Snow.")
            if row[0] != 41
        ],
    ]
    assert_threads_reconstructed(spark, threads)


def test_handles_edge_cases_timestamp_ties_and_circular_quotes(spark):
    long_text = "\n".join(
        " ".join(generate_words(line, 20)) + "." for line in range(2000)
    )
    rows = [
        (1, 7, f"> {ANSWER}\nWhere does the seminar meet?"),
        *[(2, 7, f"> Where does the seminar meet?\n{ANSWER}")] * 2,
        (3, None, long_text),
        (4, 0, f"> {long_text.splitlines()[-1]}"),
        (5, None, None),
        (6, 1, ">" * 5000),
        (None, 0, ANSWER),
    ]
    result = run_link_conversations(spark, rows)
    assert [row["parent_id"] for row in result.values()] == [
        None,
        1,
        None,
        3,
        None,
        None,
    ]
    assert [result[n]["text"] for n in (3, 4, 5, 6)] == [long_text, "", "", ""]


def test_empty_input_returns_no_rows(spark):
    assert run_link_conversations(spark, []) == {}
