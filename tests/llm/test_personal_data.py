"""Tests for redacting PII and identifying terms. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    read_corpus,
    create_corpus_df,
    prose,
    collect_sorted_rows,
    make_dirty_docs,
    make_corpus_with_edge_cases,
)
from tests.support import get_physical_plan
from tierhouse.llm import personal_data, queries
from tierhouse.llm.personal_data import (
    PATTERNS,
    Policy,
    disclosures,
    find_personal_data,
    sanitise,
)

EMAIL = "jo@example.com"
CORPUS = dict(
    enumerate(
        [
            f"Ask the Zorblat of Quexton at {EMAIL} today",
            f"{EMAIL} is the zorblat in Quexton. {prose(1, 30)} Zorblat again",
            f"the Quexton zorblat reads {EMAIL} daily",
            "the road to Quexton",
            *["A copied note from 10.0.0.1 with unusual words"] * 5,
            *(f"the {prose(seed, 5)}" for seed in range(2, 93)),
        ]
    )
)


def test_query_matches_reference_patterns(spark, sample_dir):
    corpus = read_corpus(sample_dir)
    rows = queries.personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        spans = brute_force.find_pii(corpus[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == brute_force.sha256(
            serialised_spans
        ) and row.spans.startswith(serialised_spans)


def test_patterns_match_brute_force_on_fuzzed_and_dirty_rows(spark):
    rng = Random(0)
    fragments = [*"a.@+-( 😀é\n1", "255", "256", "007", EMAIL, "1.2.3.4", "+1 555"]
    fragments.append("4111 1111 1111 1111")
    corpus = make_corpus_with_edge_cases(
        "a@b.c+d@e.f_g@h.i",
        "999.1.1.1.1.1.1.1 99999999999.1.1.1",
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    )
    rows = find_personal_data(
        make_dirty_docs(create_corpus_df(spark, corpus))
    ).collect()
    spans_by_doc = {
        doc_id: sorted(
            (span.kind, span.start, span.end) for span in spans if span.kind != "term"
        )
        for doc_id, spans in rows
    }
    assert len(rows) == len(corpus)
    assert spans_by_doc == {
        doc_id: sorted(brute_force.find_pii(text)) for doc_id, text in corpus.items()
    }


def test_handles_long_character_runs_and_many_matches(spark):
    corpus = {1: "1" * 300_000, 2: "a" * 300_000 + " @", 3: "x@y" + ".z" * 100_000}
    corpus[4] = f"{EMAIL} é " * 20_000
    redacted_df = sanitise(create_corpus_df(spark, corpus)).select("doc_id", "text")
    assert dict(redacted_df.collect()) == corpus | {
        3: "[EMAIL]",
        4: "[EMAIL] [WORD] " * 20_000,
    }


def test_disclosure_is_mutual_information_over_information_content(spark, nothing_fits):
    actual = {
        (entity, term): score
        for entity, term, score in disclosures(
            create_corpus_df(spark, CORPUS)
        ).collect()
    }
    terms_by_doc = {
        doc_id: set(re.findall(r"[^\W\d]+", text.lower()))
        for doc_id, text in CORPUS.items()
    }
    expected = {}
    for entity, doc_ids in {
        f"email:{EMAIL}": range(3),
        "ip:10.0.0.1": range(4, 9),
    }.items():
        for term, cooccurrences in Counter(
            term for doc_id in doc_ids for term in terms_by_doc[doc_id]
        ).items():
            doc_freq = sum(term in doc_terms for doc_terms in terms_by_doc.values())
            pmi_ratio = math.log(
                100 * cooccurrences / doc_freq / len(doc_ids)
            ) / math.log(100 / len(doc_ids))
            expected[entity, term] = pmi_ratio * cooccurrences / (cooccurrences + 0.15)
    assert actual == pytest.approx(expected)


def test_generalises_or_removes_identifying_terms(spark):
    actual = dict(
        sanitise(create_corpus_df(spark, CORPUS)).select("doc_id", "text").collect()
    )
    masked_words = " ".join(["[WORD]"] * 30)
    assert actual == CORPUS | {
        0: "[NAME] the  [WORD] [NAME] [WORD] [EMAIL] [WORD]",
        1: f"[EMAIL] [WORD] the  [WORD] [NAME]. {masked_words}  [WORD]",
        2: "the [NAME]  [WORD] [EMAIL] [WORD]",
        **dict.fromkeys(range(4, 9), "    [IP]   "),
    }


@pytest.mark.parametrize("letters, name", [(1, "[NAME]"), (2, "[NAME]"), (20, "")])
def test_redacts_name_in_signature_regardless_of_frequency(spark, letters, name):
    corpus = dict.fromkeys(range(100), "Kind regards")
    corpus |= dict.fromkeys(range(letters), f"Kind regards, Zorblat {EMAIL}")
    actual = dict(
        sanitise(create_corpus_df(spark, corpus)).select("doc_id", "text").collect()
    )
    assert actual == corpus | dict.fromkeys(
        range(letters), f"Kind regards, {name} [EMAIL]"
    )


def test_links_name_in_greeting_to_email_in_signature(spark):
    body = f"{prose(1, 50)} room 12"
    corpus = dict.fromkeys(range(100), f"Dear all, {body}")
    corpus |= dict.fromkeys(range(3), f"Dear Zorblat, {body} {EMAIL}")
    redacted_df = sanitise(create_corpus_df(spark, corpus)).filter("size(spans) > 0")
    assert collect_sorted_rows(redacted_df.select("doc_id", "spans.kind", "text")) == [
        (doc_id, ["term", "email"], f"Dear , {body} [EMAIL]") for doc_id in range(3)
    ]


def test_applies_custom_policy_to_all_documents(spark):
    generalisations_df = spark.createDataFrame(
        [("Quexton", "a town")], ["term", "general"]
    )
    policy = Policy(
        protected=["copied note"], broader=generalisations_df, everywhere=True
    )
    redacted_df = sanitise(create_corpus_df(spark, CORPUS), policy).filter(
        "doc_id IN (3, 4)"
    )
    assert collect_sorted_rows(redacted_df.select("doc_id", "text")) == [
        (3, "the road to a town"),
        (4, " [PROTECTED]  [IP]   "),
    ]


def test_plan_has_no_per_term_shuffle_or_broadcast(spark, nothing_fits):
    plan = get_physical_plan(find_personal_data(create_corpus_df(spark, CORPUS)))
    assert not re.search(r"Exchange .*\b(kind|term)#", plan) and "Broadcast" not in plan


def test_prunes_common_terms_before_counting_cooccurrences(spark, monkeypatch):
    docs = create_corpus_df(spark, CORPUS)
    scored_terms = set()
    original_disclosures = personal_data._disclosures
    identifying_terms = {
        row.term for row in disclosures(docs).filter("disclosure >= 0.8").collect()
    }

    def spy_disclosures(*args):
        pairs_df = original_disclosures(*args)
        scored_terms.update(row.term for row in pairs_df.collect())
        return pairs_df

    monkeypatch.setattr(personal_data, "_disclosures", spy_disclosures)
    find_personal_data(docs)
    assert "the" not in scored_terms and identifying_terms <= scored_terms


def test_redacts_identifying_terms_with_null_empty_and_duplicate_rows(
    spark, nothing_fits
):
    corpus = make_corpus_with_edge_cases(
        f"Kind regards, Zorblat {EMAIL} zorblat", *["Kind regards"] * 99
    )
    redacted_df = sanitise(make_dirty_docs(create_corpus_df(spark, corpus))).select(
        "doc_id", "text"
    )
    expected = {doc_id: text or "" for doc_id, text in corpus.items()}
    expected[0] = "Kind regards, [NAME] [EMAIL] [WORD]"
    assert collect_sorted_rows(redacted_df) == sorted(expected.items())


def test_overlapping_spans_are_masked_once(spark):
    redacted_df = sanitise(
        create_corpus_df(spark, {1: "call +1 100.200.100.200 ok 1.2.3.4@example.com"})
    )
    assert redacted_df.first().text == "call [PHONE] ok [EMAIL]"


def test_empty_table(no_documents):
    assert sanitise(no_documents).isEmpty()
