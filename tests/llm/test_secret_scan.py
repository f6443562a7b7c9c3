"""Tests that trigram-indexed secret scanning misses no matches. All credentials are dummy test values."""

import json
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.secret_scan import BASE_RULES, RULES, find_secrets, redact_secrets
from riskloom.llm.texts import TextBatch
from riskloom.llm.trigrams import TrigramIndexer, regex_to_trigram_query
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_by_id, documents

PATTERNS = [rule.pattern for rule in BASE_RULES] + [
    r"ab(cd|ef)?gh+i{2,3}",
    r"(abc|x)yz|[Kk]ey\d+end",
    r"(?:né){2}[^a]tail",
    r"(?i:AbC)(de)*fgh",
    r"(abc)\1[a-c]{3}",
]


def search_candidates(pattern, texts):
    query = regex_to_trigram_query(pattern)
    return TrigramIndexer([query]).index(TextBatch.of(texts)).search(query).tolist()


@pytest.mark.parametrize("pattern", PATTERNS)
@given(data=st.data())
@settings(max_examples=25, deadline=None, database=None)
def test_every_matching_text_is_a_candidate(pattern, data):
    assert 1 in search_candidates(
        pattern, ["", data.draw(st.from_regex(re.compile(pattern, re.ASCII)))]
    )


def test_index_prunes_candidates_unless_rule_has_no_trigrams():
    texts = ["a plain text", "API_KEY", "pass", "word", "tok en", "my Passwd"]
    assert search_candidates(BASE_RULES[0].pattern, texts) == [1, 5]
    assert [
        rule.kind for rule in RULES if not regex_to_trigram_query(rule.pattern).terms
    ] == ["hex"]
    assert search_candidates(BASE_RULES[2].pattern, texts) == list(range(6))


def test_base_spans_match_brute_force(spark):
    rng = random.Random(12)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "passwd",
        "AKIA",
        "X7" * 4,
        "0a" * 6,
        "abc",
        "é😀",
        ": ",
        *'=" \n',
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=60)) for _ in range(400))]
    actual = collect_sorted_by_id(find_secrets(documents(spark, texts)))
    expected = [brute_force.find_base_secrets(text) for text in texts]
    assert [
        [tuple(span.values()) for span in row["spans"]] for row in actual
    ] == expected
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_known_formats_are_detected_and_redacted(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "1X" * 8,
        "google": "AIza" + "X" * 35,
        "stripe": "sk_live_" + "X" * 24,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "bearer": "Bearer " + "X" * 30,
        "url_password": "://user:madeup@",
        "assign": "token=" + "ab" * 16,
    }
    docs_df = documents(
        spark, [*(f"é {secret} end" for secret in secrets.values()), "clean", None]
    )
    assert [
        row["spans"][0]["kind"]
        for row in collect_sorted_by_id(find_secrets(docs_df))
        if row["spans"]
    ] == list(secrets)
    assert [row["text"] for row in collect_sorted_by_id(redact_secrets(docs_df))] == [
        "é [REDACTED] end"
    ] * len(secrets) + ["clean", None]


def test_private_keys_are_fully_redacted(spark):
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    body = "\n".join(["TUFERSBVUC/+" * 5] * 3 + ["TUFERQ=="])
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,TUFERSBVUC\n"
    keys = [
        f"{begin}\n{header}\n{body}{footer}"
        for header in ("", headers)
        for footer in (f"\n{end}", "")
    ]
    texts = [*keys, *(key.replace("\n", '\\n" +\r\n  "') for key in keys)]
    texts += [json.dumps(key)[1:-1].replace("/", "\\/") for key in keys]
    redacted = collect_sorted_by_id(
        redact_secrets(documents(spark, [f'key: "{text}"; the rest' for text in texts]))
    )
    assert [row["text"] for row in redacted] == ['key: "[REDACTED]"; the rest'] * len(
        texts
    )


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
def test_repeated_partial_matches_do_not_cause_catastrophic_backtracking(rule):
    prefixes = "eyJ- eyJXXXXXXXX. token= AKIA_ abc_ ghp_ xoxb_ AIza. sk_live_ Bearer ://a: :// ----- \\ +".split()
    pattern = re.compile(rule.pattern, re.ASCII)
    header = "-----BEGIN PRIVATE KEY-----"
    for prefix in [*prefixes, "-----BEGIN ", header, "token ", " "]:
        start_time = time.process_time()
        pattern.findall(header + prefix * (2**20 // len(prefix)))
        assert time.process_time() - start_time < 2, prefix
