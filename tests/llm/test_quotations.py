"""Tests for quote-based message threading. All messages are synthetic."""

import random
from itertools import batched

from tests.llm.corpora import generate_text
from toolcrib.llm import jobs
from toolcrib.llm.quotations import thread_messages
from toolcrib.sources.constants import create_local_dataframe


def collect_threads(spark, rows: list[tuple], **options) -> list:
    schema = "conv_id bigint, turn bigint, role string, text string, level string, reply_to string"
    messages_df = create_local_dataframe(
        spark, [(*row, "mine", None) for row in rows], schema
    )
    return thread_messages(messages_df, **options).orderBy("conv_id", "part").collect()


def get_reply_links(part) -> list[tuple]:
    return [(message.turn, message.reply_to) for message in part.messages]


def test_replies_are_threaded_under_quoted_messages(spark):
    texts = [
        "How do I free a stuck drill bit?\nIt will not turn at all.\n\nAlso, which oil is best?",
        "On Monday, Kim wrote:\n> Also, which oil is best?\n\nAny light oil.",
        "> how do I free a   stuck drill\r\n> bit? It will not turn at all.\r\nHeat it gently.",
        "> Kim wrote:\n>> Also, which oil is best?\n>\n> Any light oil.\n\nEven olive oil?\n\n> from a manual\n\nOK",
        "Not that one, since 3 > 2.",
        " > Heat it gently.",
    ]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    thread, other_thread = collect_threads(
        spark, [*reversed(rows), (2, 9, "user", "> Any light oil.\nWrong thread.")]
    )
    assert get_reply_links(thread) == [
        (0, None),
        (1, 0),
        (3, 1),
        (4, None),
        (2, 0),
        (5, 2),
    ]
    assert thread.text == (
        f"<|user|>\n{texts[0]}<|end|>\n<|assistant|>\nAny light oil.<|end|>\n"
        "<|assistant|>\nEven olive oil?\n\nOK<|end|>\n<|user|>\nNot that one, since 3 > 2.<|end|>\n"
        "<|user|>\nHeat it gently.<|end|>\n"
    )
    assert get_reply_links(other_thread) == [(9, None)]


def test_short_quotes_are_linked(spark):
    texts = [
        "The bit must be replaced.\n\nThanks",
        "> The bit must be replaced.\nWhy?\n\nThanks",
        "钻头已经磨损了",
        "> > The bit must be replaced.\n> Why?\n?",
        "> 钻头已经磨损了\nAgreed, it is worn.",
        "> ?\nSee above.",
        "> Why?\n>\n> Thanks\nIt is blunt.",
        "> Thanks\nYou are welcome.",
        ">\n> \nNothing is quoted here.",
    ]
    (thread,) = collect_threads(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    assert get_reply_links(thread) == [
        (0, None),
        (1, 0),
        (2, None),
        (4, 2),
        (3, 1),
        (5, 3),
        (6, 1),
        (7, 0),
        (8, None),
    ]


def test_large_random_thread_is_ordered_depth_first_and_linked_across_parts(spark):
    rng = random.Random(0)
    parents = [
        None,
        *[rng.randrange(max(0, turn - 12), turn) for turn in range(1, 300)],
    ]
    rows = [
        (
            1,
            turn,
            "user",
            f"> message number {parent}\n> > kind regards\nmessage number {turn}\nkind regards",
        )
        for turn, parent in enumerate(parents)
    ]

    def walk(turn: int) -> list[tuple]:
        replies = (child for child, parent in enumerate(parents) if parent == turn)
        return [(turn, parents[turn])] + [
            link for reply in replies for link in walk(reply)
        ]

    assert get_reply_links(collect_threads(spark, rows)[0]) == walk(0)
    parts = collect_threads(spark, rows, part_turns=64)
    assert [len(part.messages) for part in parts] == [64, 64, 64, 64, 44]
    assert [link for part in parts for link in get_reply_links(part)] == walk(0)


def make_quoting_messages(
    conv_id: int, parent_by_turn: dict[int, int | None]
) -> list[tuple]:
    quotes = {
        turn: "" if parent is None else f"> message number {parent}\n"
        for turn, parent in parent_by_turn.items()
    }
    return [
        (conv_id, turn, "user", f"{quote}message number {turn}")
        for turn, quote in quotes.items()
    ]


def depth_first_links(parent_by_turn: dict[int, int | None]) -> list[tuple]:
    """Return (turn, parent) links in depth-first order by sorting on each message's path from the root."""
    paths, previous = {None: ()}, None
    for turn, parent in sorted(parent_by_turn.items()):
        paths[turn], previous = (
            *paths[previous if parent is None else parent],
            turn,
        ), turn
    return sorted(parent_by_turn.items(), key=lambda link: paths[link[0]])


def test_reply_order_spans_all_parts_of_a_long_conversation(spark):
    rng = random.Random(1)
    turns = sorted(rng.sample(range(-50_000, 50_000), 1100))
    random_replies = {
        turn: rng.choice([None, rng.choice(turns[:i] or [None])])
        for i, turn in enumerate(turns)
    }
    late_reply = dict.fromkeys(range(700)) | {4: 2, 600: 3}
    replies_to_root = {0: None} | dict.fromkeys(range(20, 20 * 513, 20), 0)
    short_with_gaps = {3: None, 4: None, 600: 3, 9000: 4}
    threads = [
        random_replies,
        late_reply,
        replies_to_root,
        short_with_gaps,
        dict.fromkeys(range(1, 513)),
    ]
    parts = collect_threads(
        spark,
        [
            row
            for conv_id, parent_by_turn in enumerate(threads)
            for row in make_quoting_messages(conv_id, parent_by_turn)
        ],
    )
    for conv_id, parent_by_turn in enumerate(threads):
        actual = [
            (part.part, tuple(get_reply_links(part)))
            for part in parts
            if part.conv_id == conv_id
        ]
        assert actual == list(
            enumerate(batched(depth_first_links(parent_by_turn), 512))
        )
    for part in parts:
        assert part.text == "".join(
            f"<|user|>\nmessage number {turn}<|end|>\n"
            for turn, _ in get_reply_links(part)
        )


def test_handles_nulls_duplicates_and_other_edge_cases(spark):
    long_text = generate_text(30_000, 1)
    rows = [
        (1, 0, None, None),
        *[(1, 1, "user", "> said only afterwards\nhello")] * 2,
        (1, 2, "user", "a draft"),
        (1, 2, "user", "said only afterwards"),
        (1, 3, "user", long_text),
        (1, 5, None, "> " + long_text.replace("\n", "\n> ") + "\nindeed"),
        (1, None, "user", "no turn"),
        (None, 0, "user", "no conversation"),
    ]
    (thread,) = collect_threads(spark, rows)
    assert list(map(tuple, thread.messages)) == [
        (0, None, "unknown", ""),
        (1, None, "user", "hello"),
        (2, None, "user", "said only afterwards"),
        (3, None, "user", long_text),
        (5, 3, "unknown", "indeed"),
    ]
    assert collect_threads(spark, []) == []


def test_conversations_without_quotes_preserve_order_and_text(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    parts = (
        jobs.thread_conversations(spark, data_dir).orderBy("conv_id", "part").collect()
    )
    actual = [
        (part.conv_id, message.turn, message.role, message.text)
        for part in parts
        for message in part.messages
    ]
    assert actual == sorted(
        map(tuple, spark.read.parquet(f"{data_dir}/conversations.parquet").collect())
    )
