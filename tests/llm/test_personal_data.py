"""Personal data: patterns equal plain regular expressions, and the fitted field finds other forms."""

from __future__ import annotations

import random
import re

from cohortlens.llm import personal_data, queries
from tests.llm.conftest import sentence


def plain_spans(text: str) -> list:
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)]
        if 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return personal_data.in_order(spans)


def test_patterns_on_random_strings():
    pick = random.Random(3)
    for _ in range(50_000):
        text = "".join(pick.choices("a1.2@+ -(5)\n0é", k=pick.randint(1, 60)))
        assert personal_data.in_order(personal_data.pattern_spans(text)) == plain_spans(text)


def further(text: str) -> list[tuple[str, str]]:
    usual = personal_data.pattern_spans(text)
    return sorted((kind, text[start:end]) for kind, start, end in personal_data.field_spans(text, personal_data.fit(), usual))


def test_field_finds_unusual_forms():
    """Made-up contacts, in forms that no pattern takes."""
    assert further("Please ring (415) 555-0132 or 415-555-0199.") == [("phone", "(415) 555-0132"), ("phone", "415-555-0199")]
    assert further("it is tom.b at example dot org, thanks") == [("email", "tom.b at example dot org")]
    assert further("a@b.example and info(at)example.org") == [("email", "info(at)example.org")]
    assert further("pay with 4111.1111.1111.1111 now") == [("card", "4111.1111.1111.1111")]


def test_field_leaves_other_numbers_alone():
    for text in (
        "on 2024-05-06 at 12:30 there were 1,234,567 users",
        "order 5927243074273351 left",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
        "ISBN 978-3-16-148410-0, look at this dot",
        "at noon. In 1999 and 2005, 1500000 tons",
        sentence(4, 3000),
    ):
        assert further(text) == []


def test_held_out_examples():
    """Fresh fillings of the marked sentences: nearly all spans are found, with hardly any others."""
    pick, hit, wrong, missed = random.Random(77), 0, 0, 0
    for example in personal_data.EXAMPLES.strip().splitlines() * 20:
        text, spans = personal_data._marked(example, pick)
        usual = personal_data.pattern_spans(text)
        found = {*usual, *personal_data.field_spans(text, personal_data.fit(), usual)}
        hit, wrong, missed = hit + len(found & {*spans}), wrong + len(found - {*spans}), missed + len({*spans} - found)
    assert hit / (hit + missed) > 0.95 and hit / (hit + wrong) > 0.9


def test_table_with_odd_rows(spark, odd, odd_texts, tmp_path):
    got = personal_data.find(odd).collect()
    assert len(got) == len(odd_texts)
    assert all(not r.spans for r in got)
    texts = [(1, "me@mail.example, 10.0.0.1, +1 (415) 555-0132 é 4111 1111 1111 1111"), (2, None), (3, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    listed = ",".join(":".join(map(str, span)) for span in plain_spans(texts[0][1]))
    assert rows[1].spans == listed and (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 1, 1)
    assert rows[2].spans == rows[3].spans == "" and rows[2].n_email == 0 and rows[2].base_sha256 == rows[3].base_sha256
    assert personal_data.find(odd.limit(0)).count() == 0


def test_very_long_runs():
    for text in ("1" * 300_000, "x" * 300_000 + "@", "1." * 200_000, "+1" + " " * 300_000, "1 " * 50_000, "@" * 100_000):
        usual = personal_data.pattern_spans(text)
        personal_data.field_spans(text, personal_data.fit(), usual)
