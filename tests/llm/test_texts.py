"""Quality rules, personal data, languages and toxicity on texts that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pandas as pd
import pytest

from clickscrub.llm import host_rules, language_id, personal_data, toxicity
from tests.llm.conftest import ODD_TEXTS, documents


def test_quality_counts(spark):
    text = "a b c d\na b c\n\na b c\n#x | é<"
    row = host_rules.judge_texts(documents(spark, [text])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 15, 3, 1, 9)
    assert row.base_failed and not row.kept


def test_bad_hosts_lose_their_good_texts(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, good if i % 2 or i % 10 == 0 else "short", None, "bad" if i < 200 and i % 20 != 1 else "fine") for i in range(100)]
    rows = [(i, "short" if host == "bad" and i % 10 else good, None, host) for i, _, _, host in rows]
    rows += [(1000 + i, good, None, "fine") for i in range(100)] + [(2000, good, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    for row in host_rules.judge_texts(docs).join(docs.select("doc_id", "source"), "doc_id").collect():
        assert row.kept == (row.source != "bad")


@pytest.mark.parametrize("weight", [3, 10])
def test_prior_is_found_from_small_hosts(spark, weight):
    rng = np.random.default_rng(weight)
    texts = rng.integers(1, 4, 200_000)
    failed = rng.binomial(texts, rng.beta(0.3 * weight, 0.7 * weight, len(texts)))
    mean, found = host_rules.host_prior(spark.createDataFrame(pd.DataFrame({"texts": texts, "failed": failed})))
    assert abs(mean - 0.3) < 0.01 and abs(found / weight - 1) < 0.2


def test_prior_without_larger_hosts(spark):
    hosts = spark.createDataFrame([(1, 1), (1, 0)], "texts bigint, failed bigint")
    assert host_rules.host_prior(hosts) == (0.5, 1.0)
    assert host_rules.host_prior(hosts.limit(0)) == (0.0, 1.0)


def test_odd_rows_have_verdicts(odd_docs, no_docs):
    assert host_rules.judge_texts(odd_docs).count() == len(ODD_TEXTS) + 1
    assert host_rules.judge_texts(no_docs).count() == 0
    assert personal_data.report_spans(odd_docs).count() == len(ODD_TEXTS) + 1
    assert personal_data.mask_texts(odd_docs).columns == odd_docs.columns
    assert personal_data.mask_texts(no_docs).count() == 0


# Made-up addresses and numbers.
PERSONAL = (
    "é write a@b@c.example.org, 10.0.0.1 or 10.0.0.256; card 4111 1111-1111 1111 not 4111111111111112, "
    "+49 (30) 1234567. IBAN GB82 WEST 1234 5698 7654 32, SSN 078-05-1120 but part 078-05-1120000"
)


def test_personal_data_is_found_and_masked(spark):
    docs = documents(spark, [PERSONAL, None])
    row, nothing = personal_data.report_spans(docs).orderBy("doc_id").collect()
    found = [(kind, PERSONAL[int(a) : int(b)]) for kind, a, b in (span.split(":") for span in row.spans.split(","))]
    assert found == [
        ("email", "b@c.example.org"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+49 (30) 1234567"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("national_id", "078-05-1120"),
    ]
    base = ",".join(row.spans.split(",")[:4])
    assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert nothing.spans == "" and nothing.base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = personal_data.mask_texts(docs).orderBy("doc_id").collect()
    assert masked[0].text.startswith("é write a@[EMAIL], [IP] or 10.0.0.256; card [CARD] not") and masked[1].text is None


def plain_base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """The forms that count on their own, straight from their patterns."""

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    def luhn(number):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(form, text) if holds(m)] for kind, (form, holds) in forms.items()}


def test_spans_match_plain_patterns():
    rng = random.Random(5)
    # Made-up pieces of contact details, strung together at random.
    pieces = ["+49 30 ", "030-555-0199", "4111111111111111", "4111 1111 1111 1111", "10.0.0.1", ".255", "@", "a.b", "x-1", "é", " ", "-", "+", "7", "("]
    pieces += ["078-05-1120", "tel ", "call 202 555 0143"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        found, expected = personal_data.find_spans(text), plain_base_spans(text)
        assert {kind: found[kind] for kind in expected} == expected, text
        taken = [span for spans in expected.values() for span in spans]
        for kind in personal_data.SCORED_KINDS:
            free = [s for s in personal_data.scored_spans(text, kind) if all(s[1] <= a or b <= s[0] for a, b in taken)]
            assert found.get(kind.name, []) == free, text


def test_long_contact_lists_take_time_in_proportion():
    # Made-up contacts, 2 MB of them.
    line = "Ann, phone 202 555 0143, ann@example.org, +1 202 555 0143, 10.0.0.1\n"
    times = 2_000_000 // len(line)
    began = time.process_time()
    found = personal_data.find_spans(line * times)
    assert time.process_time() - began < 5
    assert all(len(found[kind]) == times for kind in ("local_phone", "email", "phone", "ip"))


def test_weak_forms_need_telling_words():
    assert not personal_data.find_spans("part 078-05-1120 of the list")["national_id"]
    assert personal_data.find_spans("call 415-555-0132 today")["local_phone"]
    assert not personal_data.find_spans("GB82 WEST 1234 5698 7654 33 is no account")["iban"]


def test_accounts_end_where_those_of_their_country_do():
    # Well-known example accounts, not real ones; XX stands for a country without a known length.
    accounts = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "ES91 2100 0418 4502 0005 1332",
        "SE45 5000 0000 0583 9825 7466",
        "PL61 1090 1014 0000 0712 1981 2874",
        "GB82 WEST 1234 5698 7654 32",
        "BE68539007547034",
        "XX07 5390 0754 7034",
    ]
    for account in accounts:
        for after in ("", " BIC GKCCBEBB", " EUR", " EURO 20", " 12", " BE68 5390 0754 7034"):
            text = f"NO12 3456 7890 {account}{after}"
            found = [text[start:end] for start, end in personal_data.find_spans(text)["iban"]]
            assert found == [account] + ["BE68 5390 0754 7034"] * after.startswith(" BE"), text
    assert personal_data.mask("to BE68 5390 0754 7034 BIC GKCCBEBB") == "to [IBAN] BIC GKCCBEBB"


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    rng = random.Random(3)
    sounds = {"xa": ["ka", "ro", "mi", "tu"], "yb": ["sch", "ein", "lich", "ung"]}
    rows = [
        (i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20)), lang)
        for i, lang in enumerate(rng.choices(list(sounds), k=300))
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 200"))
    found = language_id.identify(docs.where("doc_id >= 200"), model).join(docs, "doc_id").collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in found)
    odd = {row.doc_id: row for row in language_id.identify(odd_docs, model).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and odd[3].lang_pred in sounds
    assert language_id.identify(no_docs, language_id.fit(no_docs)).count() == 0


def test_toxicity_learns_insults_and_their_variants(spark, odd_docs, no_docs):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghilmnoprstuv", k=rng.randrange(3, 9))) for _ in range(600)]
    insults = ["zorkwit", "grubbler", "fnordling"]  # invented for the test
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        text = rng.choices(words, k=60) + rng.choices(insults, k=3 * toxic)
        rng.shuffle(text)
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 400"))
    scores = toxicity.score_texts(docs, model).join(docs, "doc_id").where("doc_id >= 400").collect()
    assert sum((row.score >= 0.5) == (row.toxic == 1) for row in scores) >= 0.97 * len(scores)

    plain, *variants, harmless = model.insult_strength(["zorkwit", "z.o.r.k.w.i.t", "zorkkwit", "zorkwits", words[0]])
    assert plain > 0.8 and min(variants) > 0.5 and harmless < 0.3
    assert toxicity.words_of("you z o r k w i t")[-1] == "zorkwit"
    assert all(0 <= row.score <= 1 for row in toxicity.score_texts(odd_docs, model).collect())
    assert toxicity.score_texts(no_docs, toxicity.fit(no_docs.selectExpr("*", "1 toxic"))).count() == 0


def test_insults_are_learned_where_half_of_the_texts_are_toxic(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghilmnoprstuv", k=rng.randrange(3, 9))) for _ in range(600)]
    insults = ["zorkwit", "grubbler", "fnordling", "quaxel", "wumpkin"]  # invented for the test
    rows = [(i, " ".join(rng.choices(words, k=40) + [insults[i // 2 % 5]] * (i % 2)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 300"))
    scores = toxicity.score_texts(docs, model).join(docs, "doc_id").where("doc_id >= 300").collect()
    assert sum((row.score >= 0.5) == (row.toxic == 1) for row in scores) >= 0.97 * len(scores)
