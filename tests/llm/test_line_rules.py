from collections import Counter

from tallyhouse.llm.line_rules import clean_lines
from tallyhouse.llm.queries import line_rule_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_rows,
    sliding_windows,
    words,
)
from tests.support import to_multiset

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def base_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    repeat_starts = [
        i
        for i, ngram in enumerate(sliding_windows(tokens, 5))
        if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_brute_force_on_edge_cases(spark):
    threshold_text = f"a b c d e {generate_prose(1, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\n\n \na\n \na \na",
        threshold_text,
        "#*$%&|<> ?",
    ]
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    result_df = clean_lines(documents(spark, texts, doc_ids))
    assert to_multiset(result_df, *BASE_COLUMNS) == Counter(
        map(base_counts, doc_ids, texts)
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_removes_failing_lines_before_filtering_documents(spark):
    article = generate_prose(1, 200)
    boilerplate = "Home | News | Shop\nThis site uses cookies.\nbuy$$$ now!!! ***\nclick me\nLog in."
    docs_df = documents(
        spark,
        [
            f"{boilerplate}\n{article}\n\nStop!\nStop!",
            f"{boilerplate}\n{generate_prose(2, 5)}",
        ],
    )
    accepted, rejected = clean_lines(docs_df).orderBy("doc_id").collect()
    assert accepted.kept and accepted.clean_text == f"{article}\n\nStop!"
    failure_counts = (
        accepted.n_punctuation_lines,
        accepted.n_navigation_lines,
        accepted.n_boilerplate_lines,
    )
    assert failure_counts == (3, 2, 2)
    assert not rejected.base_failed and not rejected.kept and rejected.lost_share > 0.5


def test_treats_lines_of_repeated_words_as_boilerplate(spark):
    article = generate_prose(1, 200)
    emphasis = "No no no."
    repetitive_line = " ".join(
        f"{word} {word}" for word in words(generate_prose(2, 12))
    )
    docs_df = documents(
        spark, [f"{article}\n{repetitive_line}\n{emphasis}", repetitive_line]
    )
    accepted, rejected = clean_lines(docs_df).orderBy("doc_id").collect()
    assert accepted.kept and accepted.clean_text == f"{article}\n{emphasis}"
    assert (accepted.n_boilerplate_lines, accepted.n_dup_lines) == (1, 0)
    assert not rejected.base_failed and not rejected.kept


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(spark, odd_data):
    result_df = line_rule_verdicts(spark, odd_data)
    docs = read_sample_rows(odd_data, "documents")
    assert to_multiset(result_df, *BASE_COLUMNS) == Counter(
        base_counts(doc["doc_id"], doc["text"]) for doc in docs
    )
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(odd_data, "labels")
    }
    confusion = Counter(
        (quality_by_id.get(r.doc_id), r.kept)
        for r in result_df.collect()
        if not r.base_failed
    )
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).collect() == []
