from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from skyledger.llm import licenses
from skyledger.llm.corpus import read_documents
from skyledger.llm.licenses import Notice, scan_licenses
from tests.llm.support import bag, corpus_from_texts, edge_case_corpus, generate_text
from tests.support import executed_plan


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def brute_force_matches(text: str, notice: Notice) -> list[tuple[int, int, int]]:
    word_spans = [match.span() for match in re.finditer(r"\S+", text)]
    candidates = [
        (start, end)
        for start, _ in word_spans
        for _, end in word_spans
        if abs(end - start - len(notice.phrase)) <= 3
    ]
    matches = []
    for edits, start, end in sorted(
        (edit_distance(text[start:end], notice.phrase), start, end)
        for start, end in candidates
    ):
        if edits <= notice.max_edits and all(
            end <= match_start or match_end <= start
            for match_start, match_end, _ in matches
        ):
            matches.append((start, end, edits))
    return sorted(matches)


def test_match_offsets_refer_to_original_text(spark):
    # The misspellings are intentional test data.
    text = "Übung 😀: under the MIT\n  Licence; see the Apache-License, or the Genral Publik License."
    scanned = scan_licenses(corpus_from_texts(spark, [text]))
    matches = scanned.first().notices
    assert [
        (match.label, match.word, match.found, match.edits) for match in matches
    ] == [
        ("mit", 4, "MIT\n  Licence", 1),
        ("apache", 8, "Apache-License", 0),
        ("gpl", 12, "Genral Publik License", 2),
    ]
    assert all(text[match.start : match.end] == match.found for match in matches)
    assert [match.score for match in matches] == pytest.approx([10 / 11, 1, 20 / 22])
    assert "Exchange" not in executed_plan(scanned)


def test_seed_based_search_matches_brute_force(spark):
    rng, texts = random.Random(4), []
    notices = [
        *licenses.BASE_NOTICES,
        Notice("mit", "permission is hereby granted free of charge", 3),
    ]
    for trial in range(300):
        mutated_chars = list(rng.choice(notices).phrase)
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(mutated_chars) + 1)
            mutated_chars[position : position + rng.randint(0, 1)] = rng.choices(
                "aeilx ", k=rng.randint(0, 1)
            )
        parts = [
            generate_text(rng.randint(0, 2), trial),
            "".join(mutated_chars),
            generate_text(rng.randint(0, 2), -trial),
        ]
        texts.append(" ".join(re.findall(r"\w+", " ".join(parts))))
    scanned = scan_licenses(corpus_from_texts(spark, texts), notices).collect()
    assert sum(match.edits > 0 for row in scanned for match in row.notices) > 50
    for row in scanned:
        for notice in notices:
            actual = [
                (match.start, match.end, match.edits)
                for match in row.notices
                if match.phrase == notice.phrase
            ]
            assert actual == brute_force_matches(texts[row.doc_id], notice), texts[
                row.doc_id
            ]


def test_similar_phrases_do_not_cause_false_positives(spark):
    texts = [
        "submit license plates",
        "a driving license",
        "Licensed under CC BY-ND 3.0",
        generate_text(3000, "clean"),
    ]
    assert [
        row.notices for row in scan_licenses(corpus_from_texts(spark, texts)).collect()
    ] == [[]] * 4


def test_summary_counts_exact_base_phrases_in_sample_and_edge_case_rows(
    spark, sample_root, tmp_path
):
    license_texts = [
        "mit license MIT_license mit licence mit license",
        "mit mit license license",
        "é mit licenseé",
    ]
    docs = edge_case_corpus(spark)
    for extra_docs in (
        read_documents(spark, sample_root),
        corpus_from_texts(spark, license_texts),
    ):
        docs = docs.unionByName(extra_docs, allowMissingColumns=True)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    expected = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        phrases = [
            (label, phrase.split()) for label, phrase, _ in licenses.BASE_NOTICES
        ]
        label_by_position = {
            n: label
            for label, tokens in phrases
            for n in range(len(words))
            if words[n : n + len(tokens)] == tokens
        }
        labels = ",".join(sorted(set(label_by_position.values())))
        expected[
            doc_id,
            len(words),
            len(label_by_position),
            min(label_by_position, default=None),
            max(label_by_position, default=None),
            labels,
        ] += 1

    summary = licenses.query_license_summary(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in summary) == expected
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in summary
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in summary
    )
    assert {"cc-by-nc", "rights-reserved"} <= {row.labels for row in summary}


def test_handles_empty_input_and_rejects_excessive_max_edits(spark):
    assert not bag(scan_licenses(corpus_from_texts(spark, [])))
    with pytest.raises(ValueError, match="fewer edits"):
        scan_licenses(corpus_from_texts(spark, []), [Notice("any", "ab", 2)])
