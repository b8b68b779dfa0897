import random

import pytest

from shoprelay.llm.line_dedup import dedup_lines, filter_by_edit_distance
from tests.helpers import NO_BROADCAST, rows, settings
from tests.llm.corpora import documents, prose, with_extra_columns

RESULT_COLUMNS = ("doc_id", "text", "n_exact_lines", "n_near_lines")
WORDS = ["a", "b", "c", "dddd", "éé"]


def distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def is_near(a, b, max_edits, budget_a, budget_b):
    """Check by brute force whether two lines match within the edit limit and each line's character budget."""
    if min(max_edits - abs(len(a) - len(b)), budget_a, budget_b) < 0:
        return False
    if a == b or (
        a
        and b
        and a[0] == b[0]
        and is_near(a[1:], b[1:], max_edits, budget_a, budget_b)
    ):
        return True
    return any(
        is_near(
            a[i:],
            b[j:],
            max_edits - 1,
            budget_a - len("".join(a[:i])),
            budget_b - len("".join(b[:j])),
        )
        for i, j in ((1, 0), (0, 1), (1, 1))
    )


def reference_line_dedup(texts, max_edits, max_percent):
    def char_budget(words):
        return len("".join(words)) * max_percent // 100

    seen, results = [], []
    for doc_id, text in enumerate(texts):
        unique_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            words = line.split()
            candidates = [other for other in seen if other and words]
            if words in candidates:
                n_exact += 1
            elif any(
                is_near(words, prev, max_edits, char_budget(words), char_budget(prev))
                for prev in candidates
            ):
                n_near += 1
            else:
                unique_lines.append(line)
            seen.append(words)
        results.append((doc_id, "\n".join(unique_lines), n_exact, n_near))
    return results


def edited(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(WORDS, k=rng.randint(0, 1))
    return words


@pytest.mark.parametrize(
    ("max_edits", "max_percent"), [(0, 33), (1, 33), (2, 33), (2, 100)]
)
def test_dedup_lines_matches_brute_force(spark, max_edits, max_percent):
    rng = random.Random(max_edits)
    originals = [rng.choices(WORDS, k=rng.randrange(20)) for _ in range(90)]

    def generate_line():
        words = edited(rng, rng.choice(originals), rng.randrange(4))
        return rng.choice([" ", " ", "  ", "\t"]).join(words) + rng.choice(
            ["", "", " ", "\r"]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(70)
    ]
    with settings(spark, NO_BROADCAST):
        actual = rows(
            dedup_lines(documents(spark, texts), max_edits, max_percent),
            *RESULT_COLUMNS,
        )
    assert actual == reference_line_dedup(texts, max_edits, max_percent)
    assert sum(row[3] for row in actual) >= 40 * max_edits


def test_edit_distance_filter_matches_levenshtein(spark):
    rng = random.Random(0)
    sequences = [rng.choices("ab", k=rng.randrange(7)) for _ in range(400)]
    pairs = [
        (n, seq, edited(rng, seq, rng.randrange(6))) for n, seq in enumerate(sequences)
    ]
    pairs_df = spark.createDataFrame(pairs, "n int, a array<string>, b array<string>")
    for max_edits in range(4):
        expected = [(n,) for n, a, b in pairs if distance(a, b) <= max_edits]
        assert (
            rows(filter_by_edit_distance(pairs_df, "a", "b", max_edits), "n")
            == expected
        )


def test_keeps_first_of_many_templated_lines(spark):
    text_expr = "concat('Posted by user', id, ' on the first day of spring') AS text"
    deduped_df = dedup_lines(spark.range(5, 5000).selectExpr("id AS doc_id", text_expr))
    assert rows(deduped_df.filter("text != ''"), "doc_id") == [(5,)]


def test_applies_same_threshold_to_short_and_long_lines(spark):
    notice = "Copyright {} Example Corp. All rights reserved."
    texts = [
        f"{notice.format(2023)}\nPage 1\nYes",
        f"{notice.format(2024)}\nPage 2\nNo",
    ]
    assert rows(dedup_lines(documents(spark, texts)), *RESULT_COLUMNS)[1] == (
        1,
        "No",
        0,
        2,
    )


def test_supports_character_level_edit_distance(spark):
    texts = [
        "全部权利保留请勿转载😀",
        "全部权利保留请勿转载",
        "all rights",
        "allrights",
        "all lights",
        "no rights",
    ]
    deduped_df = dedup_lines(documents(spark, texts), by_character=True)
    assert rows(deduped_df.filter("n_near_lines = 1"), "doc_id") == [(1,), (3,), (4,)]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    docs = [(None, "x"), (1, "x\n\ny"), (1, "x\n\ny"), (2, None), (3, ""), (4, "y\ny")]
    docs += [(5, long_text), (6, f"{long_text} more\nz")]
    deduped_df = dedup_lines(
        with_extra_columns(documents(spark, docs), "doc", "numbers", "n_near_lines")
    )
    assert rows(deduped_df, *RESULT_COLUMNS) == [
        (1, "\ny", 1, 0),
        (1, "\ny", 1, 0),
        (2, None, 0, 0),
        (3, "", 0, 0),
        (4, "", 2, 0),
        (5, long_text, 0, 0),
        (6, "z", 0, 1),
        (None, "x", 0, 0),
    ]
    assert rows(deduped_df.select("doc", "numbers", "_result").distinct()) == [
        ("mine",) * 3
    ]


def test_deduplicates_lines_across_rows_with_same_key(spark):
    deduped_df = dedup_lines(
        documents(spark, [(1, "same\na"), (1, "same\nb")]), max_edits=0
    )
    assert sum(text.count("same") for (text,) in rows(deduped_df, "text")) == 1


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
