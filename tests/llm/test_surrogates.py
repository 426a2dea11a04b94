"""Surrogates for personal data. All persons, numbers and secrets here are made up."""

from __future__ import annotations

import re

from feedmart.llm import surrogates
from feedmart.llm.surrogates import replace_personal_data
from tests.llm import corpus

SECRET = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
ENTITIES = ["jo.doe7@mail2.example.com", "+1 (017) 555-7713", "4521940886194967", "97.51.17.173", SECRET, "Mrs. Jane Miller",
            "Herr Schmidt", "Госпожа Анна Иванова", "123-45-6789", "DE12 3456 7890 1234 5678 90", "+49 (030) 555-0001"]


def test_replacements(spark):
    texts = [f"Write to {e}, or not. Again {e}!!" for e in ENTITIES] + [ENTITIES[0], "", None, "No data: version 4.0. Call 112 in 2024.", "at +1 017 555 7713 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = {r.doc_id: r for r in replace_personal_data(docs, "a key", count_column="n").collect()}
    new = {}
    for i, entity in enumerate(ENTITIES):
        assert entity not in out[i].text and out[i].n == 2, out[i]
        first, second = re.fullmatch(r"Write to (.*), or not\. Again (.*)!!", out[i].text).groups()
        assert first == second != entity
        new[entity] = first
    assert len(set(new.values())) == len(ENTITIES)
    assert out[len(ENTITIES)].text == new[ENTITIES[0]]
    assert [out[len(ENTITIES) + i].text for i in (1, 2, 3)] == texts[-4:-1]
    shape = lambda x: re.sub(r"[0-9]", "9", x)
    for entity in (ENTITIES[1], ENTITIES[2], ENTITIES[8], ENTITIES[10]):
        assert shape(new[entity]) == shape(entity)
    # the same number written otherwise gets the same new digits
    digits = lambda x: re.sub(r"[^0-9]", "", x)
    assert digits(out[len(texts) - 1].text) == digits(new["+1 (017) 555-7713"])
    assert new["Mrs. Jane Miller"].startswith("Mrs. ") and len(new["Mrs. Jane Miller"].split()) == 3
    assert re.fullmatch(r"Госпожа [А-Яа-я]+ [А-Яа-я]+", new["Госпожа Анна Иванова"])
    assert re.fullmatch(r"[0-9a-f]{40}", new[SECRET])
    again = {r.doc_id: r.text for r in replace_personal_data(docs, "a key").collect()}
    other = {r.doc_id: r.text for r in replace_personal_data(docs, "another key").collect()}
    assert again == {i: r.text for i, r in out.items()} and other[0] != again[0]


def test_clashing_surrogates_are_drawn_again(spark):
    names = [f"Herr Q{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}{chr(97 + i // 676)}" for i in range(2000)]
    docs = spark.createDataFrame([(i, f"{n} war da. {names[i - 1]} nicht.") for i, n in enumerate(names)], "doc_id int, text string")
    out = sorted(replace_personal_data(docs, "key").collect())
    first = [re.match(r"(.*) war da\. (.*) nicht\.", r.text).groups() for r in out]
    assert len({a for a, _ in first}) == len(names)
    assert all(b == first[i - 1][0] for i, (_, b) in enumerate(first))


def test_more_entities_than_first_surrogates(spark, monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "ko"])  # 16 surnames of four syllables
    names = [f"Mr Q{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    out = replace_personal_data(spark.createDataFrame([(n,) for n in names], "text string"), "key").collect()
    assert len({r.text for r in out} - set(names)) == len(names)


def test_short_and_full_names_share_the_surname(spark):
    text = "Mr. Smith|Mr Smith|Mr John Smith|Mr. John Smith's|Mr Peter Smith|Mrs Smith|Mr Jones"
    dotted, plain, full, owner, brother, wife, other = replace_personal_data(
        spark.createDataFrame([(text,)], "text string"), "key").first().text.split("|")
    surname = plain.removeprefix("Mr ")
    assert surname not in ("Smith", other.split()[-1]) and " " not in surname
    assert (dotted, wife) == (f"Mr. {surname}", f"Mrs {surname}")
    assert re.fullmatch(rf"Mr \w+ {surname}", full) and owner == full.replace("Mr", "Mr.") + "'s"
    assert re.fullmatch(rf"Mr \w+ {surname}", brother) and brother != full


def test_given_names_of_one_surname_differ(spark):
    names = [f"Frau Q{chr(97 + i // 26)}{chr(97 + i % 26)} Schmidt" for i in range(60)]
    out = replace_personal_data(spark.createDataFrame([(n,) for n in names], "text string"), "key").collect()
    assert len({r.text for r in out}) == len(names) and len({r.text.split()[-1] for r in out}) == 1


def test_international_numbers(spark):
    numbers = ["+10175557713", "+1 017 555 7713", "+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "+37612345"]
    rows = [(i, f"at {n} now") for i, n in enumerate([*numbers, "+4521 9408 8619 4967"])]
    out = [r.text[3:-4] for r in sorted(replace_personal_data(spark.createDataFrame(rows, "doc_id int, text string"), "key").collect())]
    assert not set(out) & set(numbers)
    shape = lambda x: re.sub(r"[0-9]", "9", x)
    assert [shape(x) for x in out[:-1]] == [shape(n) for n in numbers]
    plain = [re.sub(r"\(0\)|[^0-9]", "", x) for x in out]
    assert plain[0] == plain[1] and plain[2] == plain[3] == plain[4] and len(set(plain)) == 5
    assert [x[:3] for x in out[2:6]] == ["+44", "+44", "+44", "+33"] and out[6].startswith("+376")
    assert not out[7].endswith("4967")


def test_odd_rows(spark, capsys):
    docs = corpus.with_odd_rows(spark)
    out = replace_personal_data(docs, "key")
    assert out.columns == docs.columns and out.count() == docs.count()
    assert out.where("text is null").count() == 1 and out.where("`_draws` = 'kept'").count() == docs.count()
    out.explain()
    assert "Python" not in capsys.readouterr().out
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_address_with_very_many_parts(spark):
    """A made-up address that is no host name: the text comes through, and an address behind it is still replaced."""
    rows = [(1, "a@b" + ".c" * 100_000 + " and jo@example.com"), (2, "x" * 1_000_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    assert "jo@example.com" not in found[1] and len(found[1]) > 200_000 and found[2] == rows[1][1]
