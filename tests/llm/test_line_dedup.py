import random
from itertools import groupby

import pytest

from cinderwind.llm.line_dedup import remove_repeated_lines, deduplicate_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import values


def reference_dedup(texts, width):
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        for start in range(len(non_blank) - width + 1):
            line_numbers, window = zip(*non_blank[start : start + width])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(lines)), removed.__contains__)
            if is_removed
        ]
        deduped_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield deduped_text, [
            {"first_line": span[0], "last_line": span[-1]} for span in spans
        ], len(removed)


@pytest.mark.parametrize("width", [3, 1])
def test_repeated_line_removal_matches_sequential_reference(
    spark, without_broadcasts, width
):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices([*"abcdefgh", "", " a\r"], k=rng.randint(0, 25)))
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(n if n % 7 < 3 else n % 7) for n in range(40_000)),
    ]
    deduped_df = remove_repeated_lines(documents(spark, texts).repartition(4), width)
    assert values(
        deduped_df, "text", "removed_spans", "n_lines_removed", by="doc_id"
    ) == list(reference_dedup(texts, width))


def test_handles_duplicate_rows_null_ids_and_emptied_documents(spark):
    passage = "one\ntwo\nthree"
    rows = [(None, f"{passage}\nno id"), (5, f"a\n{passage}"), (5, f"a\n{passage}")]
    rows += [(6, f"{passage}\n"), (7, ""), (8, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = deduplicate_lines(docs)
    assert deduped_df.columns == docs.columns and set(
        values(deduped_df, "key", "spans")
    ) == {("key", "spans")}
    assert values(deduped_df, "doc_id", "text") == [
        (None, "no id"),
        *rows[1:3],
        (7, ""),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
