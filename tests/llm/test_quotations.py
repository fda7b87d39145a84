"""Tests for quote-based reply linking. All messages and authors are synthetic."""

from pyspark.sql.functions import lit

from fieldtally.llm.quotations import MIN_QUOTED_SHARE, build_chats, link_replies
from tests.llm.corpus import assert_rows_equal, generate_text
from tests.support import create_df, physical_plan


def messages(spark, rows: list[tuple]):
    conflicting_columns = dict.fromkeys(
        ["number", "lines", "parent", "root", "depth", "position", "_place"], lit("x")
    )
    return create_df(
        spark, rows, "message_id long, sent_at long, role string, text string"
    ).withColumns(conflicting_columns)


def quote_text(text: str) -> str:
    return "> " + text.replace("\n", "\n> ")


def test_links_replies_across_quoting_styles(spark):
    question = "How do I clean a cast iron pan? It has rusted badly."
    rows = [
        (1, 10, "user", question),
        (
            2,
            20,
            "assistant",
            "Today, Ann wrote:\r\n> HOW do I clean a\r\n> cast-iron pan?\r\n\r\nScrub it with salt.",
        ),
        (
            3,
            30,
            "user",
            f"Thanks!\n\nBo wrote:\n> Ann wrote:\n> > {question}\n>\n> Scrub it with salt.",
        ),
        (
            4,
            25,
            "assistant",
            "> How do I clean a cast iron pan?\nGently.\n> It has rusted badly.\nOil it.",
        ),
        (
            5,
            40,
            "user",
            f"> A reply that was lost on the way.\n>> {question}\nIt worked.",
        ),
        (
            6,
            50,
            "user",
            "> Thanks! Here is much more text, from a message that nobody has kept.\nWelcome.",
        ),
        (7, 5, "user", f"> {question}\nA quote of what comes later."),
        (None, None, None, None),
        (8, 60, "user", "> Oil it."),
        (8, 60, "user", "Someone wrote:\nno quote, as 3 > 2."),
    ]
    assert_rows_equal(
        link_replies(messages(spark, [*rows, rows[2]])),
        [
            (1, 0, 0, 1, None, "user", question),
            (1, 1, 1, 2, 1, "assistant", "Scrub it with salt."),
            (1, 2, 1, 4, 1, "assistant", "Gently.\n\nOil it."),
            (1, 3, 1, 5, 1, "user", "It worked."),
            (1, 4, 2, 3, 2, "user", "Thanks!"),
            (1, 5, 2, 8, 4, "user", ""),
            (6, 0, 0, 6, None, "user", "Welcome."),
            (7, 0, 0, 7, None, "user", "A quote of what comes later."),
            (8, 0, 0, 8, None, "user", "Someone wrote:\nno quote, as 3 > 2."),
            (None, 0, 0, None, None, None, ""),
        ],
    )


def test_orders_turns_for_long_chain_high_fanout_and_duplicate_root_text(
    spark, draw, cluster_like
):
    """Messages 0-39 form a chain, 41-99 all reply to 40, and 100-159 form pairs with identical root text."""
    parents = {n: n - 1 for n in [*range(1, 40), *range(101, 160, 2)]} | dict.fromkeys(
        range(41, 100), 40
    )
    bodies = {
        n: "Hello there." if n >= 100 and n not in parents else generate_text(draw, 25)
        for n in range(160)
    }
    bodies[3] = generate_text(draw, 20_000)
    rows = [
        (
            n,
            n,
            "user",
            text + (f"\n{quote_text(bodies[parents[n]])}" if n in parents else ""),
        )
        for n, text in bodies.items()
    ]

    def build_part(root_id: int, message_ids: range) -> tuple:
        turns = [
            {
                "position": n - root_id,
                "message_id": n,
                "parent_id": parents.get(n),
                "role": "user",
                "text": bodies[n],
            }
            for n in message_ids
        ]
        return root_id, (message_ids[0] - root_id) // 50, len(message_ids), turns

    expected = [
        build_part(0, range(40)),
        build_part(40, range(40, 90)),
        build_part(40, range(90, 100)),
    ]
    expected += [
        build_part(root_id, range(root_id, root_id + 2))
        for root_id in range(100, 160, 2)
    ]
    assert_rows_equal(
        build_chats(messages(spark, draw.sample(rows, len(rows))), turns_per_part=50),
        expected,
    )


def test_interleaved_conversations_with_shared_footer_are_not_merged(spark):
    footer = "This message is meant only for the people whom it names, so delete it if it has reached you by mistake."
    steps = [f"This is step {number}." for number in range(5)]
    texts = [
        f"When does the shop open? {footer}",
        f"Who has my ladder? {footer}",
        " ".join(["Do so.", *steps]),
        *steps,
    ]
    texts += [
        f"At nine.\n{quote_text(texts[0])}",
        f"I do.\n{quote_text(texts[1])}",
        f"Done.\n{quote_text(' '.join(steps))}",
    ]
    links_df = link_replies(
        messages(spark, [(n, n, "user", text) for n, text in enumerate(texts)])
    )
    assert_rows_equal(
        links_df.filter("depth > 0").select("message_id", "parent_id"),
        [(8, 0), (9, 1), (10, 2)],
    )


def test_parent_ids_match_brute_force_search(spark, draw, cluster_like):
    sentences = [f"s{number}{'x' * draw.choice([0, 0, 9, 30])}" for number in range(40)]
    weights = [1 / rank for rank in range(1, 41)]
    levels = [
        [set(draw.choices(sentences, weights, k=draw.randint(0, 7))) for _ in range(3)]
        for _ in range(200)
    ]

    def render_message(n: int) -> str:
        return "\n".join(
            f"{'>' * level}{sentence}."
            for level in range(3)
            for sentence in sorted(levels[n][level])
        )

    def find_parent(n: int) -> int | None:
        for quote in filter(None, levels[n][1:]):
            overlap, best_id = max(
                ((len("".join(quote & levels[m][0])), m) for m in range(n)),
                default=(0, None),
            )
            if overlap / len("".join(quote)) >= MIN_QUOTED_SHARE:
                return best_id
        return None

    links_df = link_replies(
        messages(spark, [(n, n, "user", render_message(n)) for n in range(200)])
    )
    assert_rows_equal(
        links_df.select("message_id", "parent_id"),
        [(n, find_parent(n)) for n in range(200)],
    )


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(
    spark, written_plans
):
    chats_df = build_chats(messages(spark, []))
    assert chats_df.count() == 0
    assert not any(
        keyword in plan
        for plan in [*written_plans, physical_plan(chats_df)]
        for keyword in ("Python", "Arrow")
    )
