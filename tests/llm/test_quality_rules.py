from collections import Counter

from loanlens.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    find_boilerplate_lines,
)
from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    generate_text,
    sorted_rows,
    with_clashing_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_and_quality_flags_for_edge_case_rows(odd_docs):
    result_df = apply_quality_rules(odd_docs)
    expected = []
    for doc_id, text in edge_case_rows():
        counts = expected_counts(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, text or "", *counts, failed, not failed, "extra line"))
    actual_df = result_df.select(
        "doc_id", "clean_text", *COUNT_COLUMNS, "base_failed", "kept", "line"
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected)


def test_removes_boilerplate_per_host(spark, either_plan):
    notice = generate_text("notice", 70)
    footers = [
        "© 2023 Acme, all rights reserved.",
        "©  1999 ACME all rights reserved\r",
    ]
    rows = [
        (i, f"{generate_text(i, 60)}\n\n---\n{footers[i % 2]}", None) for i in range(6)
    ]
    rows += [
        (10 + i, f"{generate_text(i, 60)}\n{footers[0]}", "five pages")
        for i in range(5)
    ]
    rows += [
        (20 + i, f"{notice}\n{generate_text(i, 67 + i)}", "notices") for i in range(6)
    ]
    rows += [
        (30 + i, f"{generate_text('copied', 60)}\n{footers[0]}", "copies")
        for i in range(9)
    ]
    rows += [(40, generate_text(40, 90) + f"\n{footers[0]}" * 8, "one page")]

    result_df = apply_quality_rules(with_clashing_columns(create_docs_df(spark, rows)))
    actual = {row.doc_id: row for row in result_df.collect()}

    for i in range(6):
        assert actual[i].clean_text == f"{generate_text(i, 60)}\n\n---"
        assert (actual[i].n_removed_lines, actual[i].n_removed_words) == (1, 6)
        assert actual[20 + i].clean_text == generate_text(i, 67 + i)
    assert {i for i, row in actual.items() if not row.kept} == {20, 21, 22}
    assert all(actual[i].depleted and not actual[i].base_failed for i in (20, 21, 22))
    assert all(
        row.clean_text == row.text for i, row in actual.items() if i // 10 in (1, 3, 4)
    )


def test_boilerplate_must_exceed_host_document_frequency_threshold(spark):
    docs_df = create_docs_df(
        spark,
        [(i, generate_text(i, 9) + "\nmenu" * (i < 8), "host") for i in range(40)],
    )
    results = [
        find_boilerplate_lines(docs_df, limits=QualityThresholds(line_percent=p))
        for p in (19, 20)
    ]
    assert [
        [row.n_documents for row in lines_df.collect()] for lines_df in results
    ] == [[8], []]


def test_empty_input(no_docs):
    assert apply_quality_rules(no_docs).select(*COUNT_COLUMNS, "kept").collect() == []
