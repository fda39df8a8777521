"""Personal data: the patterns against plain regular expressions, and what the
field adds.  All addresses and numbers are made up."""

import random
import re
import time

from encore.llm import personal_data

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed([int(c) for c in digits])):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def _expected(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = (True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 12 <= len(digits) <= 19 and _luhn(digits), 9 <= len(digits) <= 15)
            if fits[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_equal_plain_expressions():
    r = random.Random(4)
    parts = ["a", "@", ".", "b.c", "1", "25", "300", "-", " ", "+4", "(0)", "4111111111111111", "_", "é", "x@y.z", "1.2.3.4", "٣"]
    some = 0
    for _ in range(20_000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 14)))
        want = _expected(text)
        some += len(want)
        assert personal_data.pattern_finds(text) == want, text
    assert some > 5000


def test_endless_words_take_linear_time():
    begin = time.time()
    for piece in ("a", "1", "1.", "+1", "@a", "a@", "1 ", "a.b@"):
        personal_data.pattern_finds(piece * 300_000)
    assert time.time() - begin < 20


def _documents(n):
    r = random.Random(9)
    number = lambda k: "".join(str(r.randint(0, 9)) for _ in range(k))
    for i in range(n):
        short = f"({number(3)}) {number(3)}-{number(4)}"
        yield i, r.choice([f"Call +1 {short} today. The office of {number(4)} is closed.", f"In {number(4)} we sold {number(2)} boats, {number(5)} in all.", f"Write to a{number(2)}@mail.example.com or visit 10.{number(2)}.3.7 now."]), None


def test_field_adds_repeated_numbers_only(spark):
    docs = spark.createDataFrame([*_documents(400)], "doc_id long, text string, base string")
    field = personal_data.fit(docs)
    odd = [
        (0, "Call +1 (743) 555-3824 today. Later: 555-3824 again."),
        (1, "In 1987 we sold 12 boats, 44310 in all."),
        (2, None),
        (3, ""),
        (4, "no numbers " * 50_000),
    ]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.base) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(odd, "doc_id long, text string"), field).collect()}
    assert got == {0: [("phone", 5, 22, True), ("phone", 37, 45, False)], 1: [], 2: [], 3: [], 4: []}
    plain = {r.doc_id: [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in r.spans if s.base] for r in personal_data.find_personal_data(docs, field).collect()}
    assert plain == {i: _expected(t) for i, t, _ in _documents(400)}


def test_distant_repeats_share_a_label(spark):
    """A number found once is found again in another notation; numbers that
    repeat nothing found, or only each other, stay out."""
    field = personal_data.fit(spark.createDataFrame([*_documents(400)], "doc_id long, text string, base string"))
    texts = {
        "Call +1 (743) 555-3824 today. " + "So they said. " * 50 + "The old line was 7435553824, they said.": ["7435553824"],
        "It took 4111111111111111 first. " + "So they said. " * 50 + "Then 4111.1111.1111.1111 as well.": ["4111.1111.1111.1111"],
        "The old line was 7435553824. " + "So they said. " * 50 + "Again 7435553824 in 1987, and 1987 boats.": [],
        "Call +1 (743) 555-3824 today. In 743 we sold 3824 boats, and 743 more.": [],
    }
    found = field.find([*texts])
    assert [[t[a:b] for a, _, b, base in spans if not base] for t, spans in zip(texts, found)] == [*texts.values()]
    field.same[:] = 0
    assert all(base for spans in field.find([*texts]) for *_, base in spans)


def test_without_documents_the_field_adds_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    field = personal_data.fit(none)
    assert personal_data.find_personal_data(none, field).count() == 0
    assert field.find(["555-3824 and +1 (743) 555-3824"]) == [[(13, 3, 30, True)]]
