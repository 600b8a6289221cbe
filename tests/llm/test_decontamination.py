"""Tests for benchmark decontamination: detection of injected leaks, false positives and latent space accuracy."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from trailgauge.llm import queries
from trailgauge.llm.decontamination.evidence import BenchmarkItem
from trailgauge.llm.decontamination.latent import Passages, fit_latent_space, words_of
from trailgauge.llm.decontamination.search import (
    RetrievalSettings,
    drop_contaminated,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"
TERMS = st.lists(st.integers(0, 3), max_size=70).map(tuple)


@settings(max_examples=100)
@given(TERMS, TERMS)
def test_common_subsequence_matches_reference_lcs(a, b):
    @cache
    def lcs_length(i, j):
        if not (i and j):
            return 0
        return (
            lcs_length(i - 1, j - 1) + 1
            if a[i - 1] == b[j - 1]
            else max(lcs_length(i - 1, j), lcs_length(i, j - 1))
        )

    assert BenchmarkItem(0, a, ()).common_subsequence(b) == lcs_length(len(a), len(b))


def test_word_tokenization_ignores_case_and_punctuation():
    tokens, counts = words_of(
        pa.array(["“Été”—x_1, ¿QUÉ?\N{NO-BREAK SPACE}東京。€", "", "..."])
    )
    assert [word.decode() for word in tokens.to_pylist()] == [
        "été",
        "x",
        "1",
        "qué",
        "東京",
        "€",
    ]
    assert counts.tolist() == [6, 0, 0]


def test_randomized_basis_approximates_exact_svd(spark, rng):
    topics = [words(rng, 6) for _ in range(10)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=60) + words(rng, 4))
        for _ in range(300)
    ]
    vocabulary = words_of(pa.array(texts[:50]))[0].unique()
    items, corpus = (
        Passages.of(pa.array(subset), vocabulary) for subset in (texts[:50], texts[50:])
    )
    latent_space = fit_latent_space(
        create_df(spark, enumerate(texts[50:]), "seed long, text string"),
        vocabulary,
        items,
        10,
        0,
    )

    term_counts = [
        np.concatenate(list(passages.times(np.eye(len(vocabulary) + 1))))[:, :-1]
        for passages in (items, corpus)
    ]
    distinct_items = {frozenset(text.encode().split()) for text in texts[:50]}
    doc_frequencies = np.array(
        [
            sum(word in item for item in distinct_items)
            for word in vocabulary.to_pylist()
        ]
    )
    assert latent_space.idf[:-1] == pytest.approx(np.log((100 + 1) / doc_frequencies))
    matrix = np.vstack(
        [
            term_counts[0],
            term_counts[1] * (len(term_counts[0]) / len(term_counts[1])) ** 0.5,
        ]
    )
    exact_energy = (
        np.linalg.svd(matrix * latent_space.idf[:-1], compute_uv=False)[:10] ** 2
    ).sum()
    assert (
        0.85 * exact_energy
        <= ((matrix @ latent_space.term_vectors[:-1]) ** 2).sum()
        <= 1.001 * exact_energy
    )


@pytest.mark.parametrize("block_chars", [10**6, 40_000])
def test_detects_copies_paraphrases_and_excerpts(spark, rng, block_chars):
    questions = [words(rng, rng.randint(40, 60)) for _ in range(200)]
    answers = [words(rng, 4) for _ in range(200)]

    def paraphrase(question, answer):
        return [
            new_word
            for n, word in enumerate(question + answer)
            for new_word in (words(rng, 2) if n % 6 == 3 else [word])
        ]

    transforms_by_reason = {
        "subsequence": [
            lambda question, answer: [
                f"{word.upper()},\n" for word in question + answer
            ],
            paraphrase,
        ],
        "answer": [lambda question, answer: answer + question[::-1]],
        "excerpt": [lambda question, answer: question[5:23]],
        None: [
            lambda question, answer: question[:7] + words(rng, 30) + answer,
            lambda question, answer: [],
        ],
    }
    cases = [
        (reason, transform)
        for reason, transforms in transforms_by_reason.items()
        for transform in transforms
    ] * 25
    rows, expected = [], []
    for n, (reason, transform) in enumerate(cases):
        rows.append(
            (
                n,
                " ".join(
                    words(rng, rng.randint(0, 300))
                    + transform(questions[n], answers[n])
                    + words(rng, n)
                ),
            )
        )
        expected.append((n, bool(reason), [n] * bool(reason), reason))
    items = [(n, " ".join(questions[n]), " ".join(answers[n])) for n in range(200)]
    benchmark_df = create_df(spark, items, f"{BENCHMARK_SCHEMA}, answer string")
    retrieval = RetrievalSettings(block_chars=block_chars)
    assert_rows_equal(
        flag_contaminated(
            create_documents_df(spark, rows), benchmark_df, retrieval=retrieval
        ).drop("share"),
        expected,
    )


def test_detects_short_items_and_excerpts_despite_shared_vocabulary(spark, rng):
    items = [(n, random_text(rng, 6 + n % 10 if n < 200 else 60)) for n in range(400)]
    excerpts = [
        (n, text.split() if n < 200 else text.split()[n % 40 :][:13])
        for n, text in items
    ]
    contaminated_rows = [
        (n, " ".join(words(rng, 40 + n) + excerpt + words(rng, 100)))
        for n, excerpt in excerpts
    ]
    clean_rows = [(n, random_text(rng, 300)) for n in range(400, 600)]
    flagged_df = flag_contaminated(
        create_documents_df(spark, contaminated_rows + clean_rows),
        create_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert_rows_equal(
        flagged_df.filter("contaminated").select("doc_id", "item_ids"),
        [(n, [n]) for n, _ in contaminated_rows],
    )


@pytest.mark.parametrize(("item_count", "copies"), [(200, 1), (200, 500), (1, 500)])
def test_detects_paraphrased_item_even_at_high_document_frequency(
    spark, rng, item_count, copies
):
    item = [f"term{n}" for n in range(30)]
    paraphrase = " ".join(
        "other" if n % 3 == 1 else word for n, word in enumerate(item)
    )
    items = [
        (0, " ".join(item)),
        *[(n, random_text(rng, 30)) for n in range(1, item_count)],
    ]
    contaminated_rows = [
        (n, f"{paraphrase} {random_text(rng, n % 3)}") for n in range(copies)
    ]
    clean_rows = [(n, random_text(rng, 30)) for n in range(500, 1500)]
    flagged_df = flag_contaminated(
        create_documents_df(spark, contaminated_rows + clean_rows),
        create_df(spark, items, BENCHMARK_SCHEMA),
    ).filter("contaminated")
    assert_rows_equal(
        flagged_df.select("doc_id", "item_ids", "reason"),
        [(n, [0], "subsequence") for n, _ in contaminated_rows],
    )


def test_does_not_flag_shared_question_template(spark):
    template = "which of the following is the best way to describe"
    items = [(n, f"{template} a{n} b{n} c{n} d{n}") for n in range(100)]
    docs_df = create_documents_df(
        spark, [(1, f"{template} a7 rain"), (2, f"{template} a7 rain c7 d7")]
    )
    flagged_df = flag_contaminated(
        docs_df, create_df(spark, items + items[7:8] * 200, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(flagged_df.select("doc_id", "item_ids"), [(1, []), (2, [7])])


def test_detects_items_in_scripts_without_spaces(spark):
    # The questions and surrounding texts are synthetic test data.
    questions = [
        "世界上哪一种鸟下的蛋最大，它生活在什么地方？",
        "日本で一番長い川について正しいものはどれですか。",
        "せかいでいちばんおおきなたまごをうむとりはなんですか",
        "นกชนิดใดวางไข่ที่มีขนาดใหญ่ที่สุดในโลก",
        "谁发明了电话？",
    ]
    contaminated_cases = [
        (f"前文のあとกับ{question.rstrip('？。')}という后文", n)
        for n, question in enumerate(questions)
    ]
    contaminated_cases.append(("请问世界上哪种鸟产的蛋最大, 它住在什么地方呢", 0))
    clean_texts = [
        "今天的天气很好，我们一起去公园看鸟。",
        "税金について正しいものはどれですか。",
        "東京でありがとうと言う",
        "วันนี้อากาศดีที่สุดในโลก",
    ]
    cases = [*contaminated_cases, *[(text, None) for text in clean_texts]]
    benchmark_df = create_df(
        spark, enumerate([*questions, "東京", "ありがとう"]), BENCHMARK_SCHEMA
    )
    flagged_df = flag_contaminated(
        create_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)]),
        benchmark_df,
    )
    expected = [
        (n, [] if item_id is None else [item_id])
        for n, (_, item_id) in enumerate(cases)
    ]
    assert_rows_equal(flagged_df.select("doc_id", "item_ids"), expected)


def test_treats_letters_as_subword_units_to_avoid_false_positives(spark, rng):
    def random_thai_letters(count):
        # The text is synthetic test data.
        return "".join(
            rng.choices(
                [chr(code_point) for code_point in range(ord("ก"), ord("ฮ"))], k=count
            )
        )

    question = random_thai_letters(150)
    answer = random_thai_letters(6)
    texts = [
        random_thai_letters(50) + question[20:59] + random_thai_letters(50),
        random_thai_letters(300) + question[20:40] + answer + random_thai_letters(300),
    ]
    texts.append(
        answer + "".join(question[start : start + 5] for start in range(145, -1, -5))
    )
    benchmark_df = create_df(
        spark, [(1, question, answer)], f"{BENCHMARK_SCHEMA}, answer string"
    )
    flagged_df = flag_contaminated(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert_rows_equal(
        flagged_df.select("doc_id", "reason"),
        [(0, "excerpt"), (1, None), (2, "answer")],
    )


def test_handles_edge_case_rows_and_leak_at_end_of_long_document(spark, rng):
    item = random_text(rng, 20)
    short_item = "Which bird lays the largest egg?"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, short_item),
    ]
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (11, "the same id as a leak"),
    ]
    contaminated_rows = [
        (10, f"{random_text(rng, 200_000)} {item}"),
        (11, item),
        (11, item),
        (None, item),
    ]
    contaminated_rows.append((13, f"{'bird ' * 42}{item} {'bird ' * 50}"))
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *clean_rows,
                *contaminated_rows,
                (12, f"{random_text(rng, 50)} {short_item} {random_text(rng, 50)}"),
            ],
        )
    )
    expected = [(doc_id, False, [], None) for doc_id, _ in clean_rows]
    expected += [(doc_id, True, [1, 2], 1.0) for doc_id, _ in contaminated_rows]
    assert_rows_equal(
        flag_contaminated(docs_df, benchmark_df).drop("reason"),
        [*expected, (12, True, [], 1.0)],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )


def test_handles_empty_tables(spark):
    rows = [(1, "a b c d e f g h")]
    numeric_answers_df = create_df(
        spark, [(*rows[0], 42), (*rows[0], None)], f"{BENCHMARK_SCHEMA}, answer int"
    )
    assert_rows_equal(
        flag_contaminated(create_documents_df(spark, []), numeric_answers_df), []
    )
    assert_rows_equal(
        flag_contaminated(
            create_documents_df(spark, rows), create_df(spark, [], BENCHMARK_SCHEMA)
        ),
        [(1, False, [], None, None)],
    )


def test_contamination_query_matches_substring_search(spark, sample_dir):
    items = collect_sorted_rows(queries.load_table(spark, sample_dir, "benchmark"))
    rows = collect_sorted_rows(
        queries.load_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, sorted(item_id for item_id, item in items if item in text))
        for doc_id, text in rows
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, sample_dir).select("doc_id", "item_ids"),
        expected,
    )
