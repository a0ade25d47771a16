"""Personal data is found where plain patterns find it, and where learned contexts announce it.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import re

from farcover.llm.personal_data import add_stated_forms, find_personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["a", "b7", "1", "22", "255", "256", "4111 1111 1111 1111", "4111-1111-1111-1111", ".", "@", "-", " ", "+", "+1 (487) 555-7209",
         "(", ")", "x@y.z", "1.2.3.4", "é", "\U0001f600", "", "", "\n", "_", "%", "0001", "4111111111111111"]


def plain(text):
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            if {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match.group().split(".")),
                "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                yield kind, match.start(), match.end()


def test_stated_forms_match_plain_patterns(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(500)] + [None, "", "x@y.zz " * 1000]
    rows = add_stated_forms(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [(s.kind, s.start, s.end) for s in r.found] for r in rows} == {t: list(plain(t or "")) for t in texts}


def test_contexts_of_known_finds_lead_to_new_ones(spark):
    rows = [(i, f"please write to user{i}@mail.example.com about it", "x") for i in range(12)]
    rows += [(20, "Please write to anna(at)home7 now", None), (21, "we went to room7 again", ""), (22, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert spans[20] == [("email", 16, 29)] and spans[21] == spans[22] == [] and spans[3] == [("email", 16, 38)]
    assert {r.doc_id: r.text for r in redact(docs).collect()}[20] == "Please write to [email] now"
    assert redact(docs.limit(0)).collect() == []


def found_in(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}


def test_numbers_written_with_blanks_teach_contexts_and_are_found_whole(spark):
    texts = [f"please call me at +1 (017) 555-77{i} today" for i in range(10, 22)]
    texts += ["Just call me at 017 555 7713, then wait", "call me at 0175557 3rd floor", "call me at 017 555 10.0.0.1 or so", "we met at 017 555 7713"]
    spans = found_in(spark, texts)
    assert spans[0] == [("phone", "+1 (017) 555-7710")]
    assert spans[12] == [("phone", "017 555 7713")] and spans[13] == [("phone", "0175557")] and spans[15] == []
    assert spans[14] == [("ip", "10.0.0.1"), ("phone", "017 555")]


def test_rare_contexts_count_beside_any_number_of_frequent_ones(spark):
    texts = [" ; ".join(f"p{'abcdefghij'[c // 100]}{'abcdefghij'[c // 10 % 10]} q{'abcdefghij'[c % 10]} u{i}@mail.example.com" for c in range(1000)) for i in range(6)]
    texts += [f"reach out u{i}@mail.example.com" for i in range(5)] + [f"my box +1 (017) 555-77{i}" for i in range(10, 15)]
    spans = found_in(spark, [*texts, "reach out anna(at)home7", "my box 0175557713"])
    assert spans[16] == [("email", "anna(at)home7")] and spans[17] == [("phone", "0175557713")]


def test_contexts_hold_across_any_white_space(spark):
    texts = [f"please write{gap}to{gap}user{i}@mail.example.com" for i, gap in enumerate([" ", "\n", "\t", "  ", "\r\n", " \n "])]
    spans = found_in(spark, [*texts, "please write to\nanna(at)home7", "write\t to  anna(at)home8 \n", "write to anna(at)home9"])
    assert [spans[i] for i in (6, 7, 8)] == [[("email", f"anna(at)home{n}")] for n in (7, 8, 9)]


def test_identifiers_found_by_context_lead_to_further_contexts(spark):
    texts = [f"please write to user{i}@mail.example.com" for i in range(12)]
    texts += [f"please write to anna(at)home{i}" for i in range(6)] + [f"on the board my handle anna(at)home{i}" for i in range(6)]
    spans = found_in(spark, [*texts, "here my handle bert(at)work9", "here my table bert7"])
    assert spans[12] == [("email", "anna(at)home0")] and spans[18] == [("email", "anna(at)home0")]
    assert spans[24] == [("email", "bert(at)work9")] and spans[25] == []


def test_a_text_of_very_many_addresses(spark):
    many = "".join(f"write to é{i} u{i}@mail.example.com\n" for i in range(60_000))
    docs = spark.createDataFrame([(1, many), (2, "none here")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in redact(docs).collect()} == {1: re.sub(r"u\d+@mail.example.com", "[email]", many), 2: "none here"}
