"""Personal data: plain matches against the full patterns, disguised ones by
what they cover. All names, addresses and numbers are made up for the test."""

import random
import re
import time

from tablegraph.llm import pii


def slow_emails(text):
    return [m.span() for m in
            re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]


def test_emails_equal_the_full_pattern():
    rng = random.Random(0)
    for _ in range(20000):
        text = "".join(rng.choices("ab.@- é", k=rng.randrange(16)))
        assert list(pii._emails(text)) == slow_emails(text), text


def covered(text):
    plain = pii.find_plain(text)
    return ([(pii.KINDS[k], text[a:z]) for a, k, z in plain],
            [(pii.KINDS[k], text[a:z]) for a, k, z in pii.find_disguised(text, plain)])


def test_plain_and_disguised_spans():
    assert covered("mail a.b@ex.org, 10.0.0.255 or 10.0.0.256") == (
        [("email", "a.b@ex.org"), ("ip", "10.0.0.255")], [])
    assert covered("card 4111 1111 1111 1111, not 4111 1111 1111 1112") == (
        [("card", "4111 1111 1111 1111")], [])
    assert covered("é call +1 (415) 555-0100 now") == ([("phone", "+1 (415) 555-0100")], [])
    assert covered("é to jo.doe (at) example [dot] org!") == (
        [], [("email", "jo.doe (at) example [dot] org")])
    assert covered("write jo at example dot org or a@b.cd") == (
        [("email", "a@b.cd")], [("email", "jo at example dot org")])
    assert covered("so jо@exаmple.org it is")[1] == [("email", "jо@exаmple.org")]  # Cyrillic о, а
    assert covered("ring plus one four one five five five five zero one zero zero, ok")[1] == [
        ("phone", "plus one four one five five five five zero one zero zero")]
    assert covered("at home the dot is on one two three") == ([], [])
    assert covered("ip １０.0.0.1")[1] == [("ip", "１０.0.0.1")]
    assert covered("") == ([], [])


def test_letters_that_look_like_no_latin_one():
    for text in ("вкмнт ВКМНТ скоро придёт", "βεμτ και ΒΕΜΤ", "5 µm", "ſix ſix ſix ſix ſix ſix ſix fıve"):
        assert covered(text) == ([], [])
        assert covered(f"{text} jо@exаmple.org")[1] == [("email", "jо@exаmple.org")]  # Cyrillic о, а


def test_spelled_digits_of_any_number_and_combined_disguises():
    for kind, said in [("ip", "one nine two dot one six eight dot one dot one"),
                       ("ip", "10 dot zero dot 0.one"),
                       ("phone", "+1 four one five 555 0100"),
                       ("phone", "plus 1 415 five five five 0100"),
                       ("card", "4111 one one one one 1111 1111"),
                       ("email", "joe at exаmple dot org"),  # Cyrillic а
                       ("email", "joe dot doe@exаmple.org"),
                       ("ip", "оne dot two dot three dot four")]:  # Cyrillic о
        assert covered(f"é so {said}, ok") == ([], [(kind, said)])
    assert covered("é ４111 1111 1111 1111 one") == ([], [("card", "４111 1111 1111 1111")])
    assert covered("one of two at 7 or nine, plus 3 dot") == ([], [])


def test_rows(spark):
    docs = spark.createDataFrame([(1, "x a@b.cd"), (1, "x a@b.cd"), (None, None), (3, "")],
                                 "doc_id long, text string").selectExpr("*", "1 as spans")
    got = pii.find_personal_data(docs).collect()
    assert sorted(len(r.spans) for r in got) == [0, 0, 1, 1]
    assert tuple(got[0].spans[0]) == ("email", 2, 8, False)
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_ordinary_sentences_are_no_emails():
    for text in ("See the docs at python.org", "We met at example.com", "He arrived at 10.30"):
        assert pii.find_disguised(text, pii.find_plain(text)) == []
    text = "Write to joe at mail.example dot org"  # made up for the test
    assert pii.find_disguised(text, []) == [(9, 0, len(text))]


def test_long_texts_take_linear_time():
    start = time.perf_counter()
    assert pii.find_plain("7" * 1_000_000) == []
    text = "joe (at) example (dot) org, " * 20_000  # made up for the test
    assert len(pii.find_disguised(text, [])) == 20_000
    assert time.perf_counter() - start < 20
