"""Replace personal data by surrogates that keep its type, format and identity.

Mail addresses, phone numbers, card and account numbers, network addresses, secrets and
titled names are found by patterns. Each gets a replacement of the same form, computed
from a secret key and the entity's normal form. So one person's number becomes the same
new number everywhere, however it is written, while without the key nobody can
tell which it was. Surnames and given names are replaced separately: a person named in
full and later by surname only keeps one surname.

Two entities could draw the same surrogate, or one that is somebody's real data. The
different entities of the corpus are therefore checked against each other, and all but
one of a clash draw again until none is left. Names get longer with every draw, numbers
after some draws, so there are always enough. Only these exceptions are remembered and
joined to the documents. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import free_name, stored

# One pattern per type of entity, tried in this order.
PATTERNS = {
    "mail": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+@[\p{L}0-9-]{1,63}(?:\.[\p{L}0-9-]{1,63}){0,126}\.\p{L}{2,24}",  # a host name has at most 127 parts
    "network": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    # grouped 3-3-4, or international: a plus and 8 to 15 digits, but no card number
    "phone": (r"(?<![0-9A-Za-z])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}"
              r"|\+(?!(?:[0-9]{4}[ -]){3}[0-9]{4})[0-9](?:[ .()/-]{0,2}[0-9]){7,14})(?![0-9])"),
    "secret": r"(?<![0-9A-Za-z])(?=[0-9]*[A-Fa-f])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z])(?:[A-Z]{2}[0-9]{2}(?: ?[0-9]{4}){3,7}(?: ?[0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9](?:[ -]?[0-9]){12,18})(?![0-9])",
    "name": (r"(?<!\p{L})(?:Mrs?|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Господин|Госпожа)\.? "
             r"\p{Lu}[\p{L}'-]+(?:(?<!'s) \p{Lu}[\p{L}'-]+)?"),
}
# Country codes by their first digits, so that they end at the same place with and without a separator.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# title, given name if there is one, surname, and what follows the surname, as in "Mr Miller's"
_NAME = r"^(\p{L}+\.?) (?:([^ ]+) )?([^ ]+?)((?:'s|['-])*)$"
_FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа)\b.*"
# Given names by script and gender, and syllables for surnames.
GIVEN = {
    ("latin", True): ["Ada", "Clara", "Emma", "Helen", "Irene", "Julia", "Laura", "Maria", "Nora", "Olivia", "Paula", "Rosa", "Sara", "Teresa", "Vera", "Wilma"],
    ("latin", False): ["Adam", "Bruno", "Carl", "David", "Erik", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Robert", "Simon", "Victor"],
    ("cyrillic", True): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
    ("cyrillic", False): ["Антон", "Борис", "Виктор", "Иван", "Кирилл", "Максим", "Олег", "Павел"],
}
SYLLABLES = {"latin": ["ba", "del", "fo", "gan", "hel", "ko", "lin", "mar", "nor", "pe", "ran", "sel", "to", "ver", "win", "zan"],
             "cyrillic": ["ба", "вел", "го", "дан", "зел", "ко", "лин", "мар", "нор", "пе", "ран", "сел", "то", "вер", "фин", "ян"]}
SAME_LENGTH_DRAWS = 8  # numbers that clash more often get further digits


def entity_type(value: Column) -> Column:
    """Which pattern an extracted entity belongs to."""
    kind = F.lit("account")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def entities(values: Column) -> Column:
    """Array of extracted strings -> array of (value, kind, normal, given).

    ``normal`` is type and content, the same for all ways to write an entity; of a name it
    is the surname. ``given`` is the gender and given name of a name that has one, else null.
    """
    typed = F.transform(values, lambda v: F.struct(v.alias("value"), entity_type(v).alias("kind")))
    part = lambda e, i: F.lower(F.regexp_extract(e["value"], _NAME, i))
    return F.transform(typed, lambda e: F.struct(
        e["value"].alias("value"), e["kind"].alias("kind"),
        F.concat(e["kind"], F.lit(":"), F.when(e["kind"].isin("phone", "account"), F.upper(F.regexp_replace(e["value"], r"\(0\)|[^0-9A-Za-z+]", "")))
                 .when(e["kind"] == "name", part(e, 3)).otherwise(F.lower(e["value"]))).alias("normal"),
        F.when((e["kind"] == "name") & (part(e, 2) != ""), F.concat(
            F.when(e["value"].rlike(_FEMALE), "female:").otherwise("male:"), part(e, 2))).alias("given")))


def _person(given: Column, surname: Column) -> Column:
    """The normal form under which a given name is drawn: given names differ within a surname."""
    return F.concat(given, F.lit(" "), surname)


def _number(digest: Column, at: int, below: int) -> Column:
    """A number under ``below`` from six hex digits of a digest."""
    return (F.conv(F.substring(digest, at, 6), 16, 10).cast("bigint") % below).cast("int")


def _pick(words: list[str], digest: Column, at: int) -> Column:
    return F.get(F.array(*[F.lit(w) for w in words]), _number(digest, at, len(words)))


def _syllables(script: str, digest: Column, count: Column) -> Column:
    """``count`` syllables, one for each hex digit of a digest."""
    words = F.array(*[F.lit(w) for w in SYLLABLES[script]])
    places = F.slice(F.sequence(F.lit(1), F.lit(64)), F.lit(1), count)
    return F.array_join(F.transform(places, lambda i: F.get(words, (
        F.conv(F.substr(digest, i, F.lit(1)), 16, 10).cast("int") % len(SYLLABLES[script])))), "")


def surrogates(found: Column, draw, key: str) -> Column:
    """The replacements of an array of entities.

    ``draw`` gives, for a normal form, how often it had to draw again.
    """
    digest = lambda part, normal: F.sha2(F.concat_ws("|", F.lit(key), F.lit(part), draw(normal).cast("string"), normal), 256)
    person = lambda e: _person(e["given"], e["normal"])
    keyed = F.transform(found, lambda e: F.struct(
        e["value"].alias("value"), e["kind"].alias("kind"), digest("a", e["normal"]).alias("a"), digest("b", e["normal"]).alias("b"),
        draw(e["normal"]).alias("draw"), F.when(e["given"].isNotNull(), F.struct(
            digest("a", person(e)).alias("a"), draw(person(e)).alias("draw"))).alias("given")))
    return F.transform(keyed, _surrogate)


def _surrogate(e: Column) -> Column:
    value, kind, digest = e["value"], e["kind"], e["a"]
    return (F.when(kind == "mail", _like(value, _mail(digest))).when(kind == "network", _network(digest))
            .when(kind == "secret", _like(value, F.substr(digest, F.lit(1), F.length(value))))
            .when(kind == "name", _name(value, digest, e["draw"], e["given"])).otherwise(_digits(value, F.concat(digest, e["b"]), e["draw"])))


def _like(value: Column, new: Column) -> Column:
    """``new`` in capitals if ``value`` is."""
    return F.when(value == F.upper(value), F.upper(new)).otherwise(new)


def _mail(digest: Column) -> Column:
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    return F.concat(F.substring(letters, 1, 12), F.lit("@"), F.substring(letters, 13, 6), F.lit(".example.org"))


def _network(digest: Column) -> Column:
    return F.concat_ws(".", *[(_number(digest, 1 + 6 * i, 254) + 1).cast("string") for i in range(4)])


def _digits(value: Column, digest: Column, draw: Column) -> Column:
    """New digits in the old format; a country code stays, and so does a "(0)" after it.

    The n-th digit becomes the n-th of the key's digits, whatever stands between them.
    """
    drawn = F.translate(digest, "abcdef", "")
    country = F.length(F.regexp_extract(value, _COUNTRY, 0))
    further = F.substr(drawn, F.lit(40), F.greatest(draw - SAME_LENGTH_DRAWS, F.lit(0)))
    marked = F.replace(value, F.lit("(0)"), F.lit("(o)"))
    new = F.array_join(F.transform(F.split(marked, ""), lambda c, i: F.when(
        c.rlike("[0-9]") & (i >= country),
        F.substr(drawn, F.length(F.regexp_replace(F.substr(marked, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)), "")
    return F.concat(F.replace(new, F.lit("(o)"), F.lit("(0)")), further)


def _name(value: Column, digest: Column, draw: Column, given: Column) -> Column:
    """A name of the same title, gender, script and number of words; longer with each draw."""
    part = lambda i: F.regexp_extract(value, _NAME, i)
    by_script = lambda word, new: F.when(word.rlike(r"\p{IsCyrillic}"), new("cyrillic")).otherwise(new("latin"))

    def first(script: str) -> Column:
        start = F.when(value.rlike(_FEMALE), _pick(GIVEN[script, True], given["a"], 1)).otherwise(_pick(GIVEN[script, False], given["a"], 1))
        return F.concat(start, _syllables(script, F.substr(given["a"], F.lit(7)), given["draw"]))

    surname = by_script(part(3), lambda script: F.initcap(_syllables(script, digest, draw + 4)))
    return F.concat(F.concat_ws(" ", part(1), F.when(given.isNotNull(), by_script(part(2), first)), surname), part(4))


def redrawn_entities(different: DataFrame, key: str) -> DataFrame:
    """(normal, draw): the entities of (normal, surname, value) whose first surrogate is not theirs alone.

    Of those that meet, the first in order of its normal form keeps the surrogate, unless it
    is real data of the corpus. Entities differ in ``normal``. ``surname`` is set for given
    names, which are compared with those of the same surname.
    """
    current = stored(different.withColumn("draw", F.lit(0)), "entities")
    real = current.select(F.col("normal").alias("new"), F.lit(True).alias("real"))
    while True:
        new = F.get(entities(surrogates(entities(F.array("value")), lambda _: F.col("draw"), key)), F.lit(0))
        drawn = stored(current.withColumn("_new", new).withColumn(
            "new", F.when(F.col("surname").isNull(), F.col("_new.normal")).otherwise(_person(F.col("_new.given"), F.col("surname")))).drop("_new"),
            "drawn-surrogates")
        owners = drawn.groupBy("new").agg(F.min(F.struct((-F.col("draw")).alias("order"), F.col("normal"))).alias("owner"),
                                          F.count(F.lit(1)).alias("drawers")).join(real, "new", "left").where("real or drawers > 1")
        again = drawn.join(owners, "new").where(F.col("real") | (F.col("owner.normal") != F.col("normal"))).select(
            F.col("normal").alias("again"))
        again = stored(again, "clashing-entities")
        if again.isEmpty():
            return current.where("draw > 0").select("normal", "draw")
        current = stored(current.join(again, F.col("normal") == F.col("again"), "left").select(
            "normal", "surname", "value", (F.col("draw") + F.col("again").isNotNull().cast("int")).alias("draw")), "entities")


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """``docs`` with a surrogate in place of every entity found in the text.

    The same key gives the same surrogates in every run over the same corpus. Whoever
    has it can test guesses, so keep it secret. Null and empty texts stay as they are; other columns pass
    through. ``count_column`` names a column to add: how many entities were replaced.
    """
    text = F.col(text_column)
    some = docs.where(text.rlike(ANY)).select(F.xxhash64(text).alias("text_key"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found"))
    one = some.select("text_key", F.explode(entities(F.col("found"))).alias("one")).select("text_key", "one.*")
    own = F.struct("normal", F.lit(None).cast("string").alias("surname"))
    given = F.struct(_person(F.col("given"), F.col("normal")).alias("normal"), F.col("normal").alias("surname"))
    found = stored(one.select("text_key", "value", F.explode(F.when(F.col("given").isNull(), F.array(own)).otherwise(F.array(own, given))).alias(
        "part")).select("text_key", "part.*", "value").distinct(), "found-entities")
    redrawn = redrawn_entities(found.groupBy("normal", "surname").agg(F.min("value").alias("value")), key)
    by_text = stored(found.select("text_key", "normal").distinct().join(redrawn, "normal").groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("normal", "draw"))).alias("draws")), "redrawn-by-text")

    text_key, draws, values = (free_name(docs, x) for x in ("_text_key", "_draws", "_values"))
    joined = docs.join(by_text.toDF(text_key, draws), F.xxhash64(text) == F.col(text_key), "left")
    listed = joined.withColumn(values, F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    draw = lambda normal: F.coalesce(F.try_element_at(F.col(draws), normal), F.lit(0))
    new = surrogates(entities(F.col(values)), draw, key)
    replaced = F.when(F.size(values) > 0, F.array_join(F.zip_with(
        F.split(text, ANY, -1), new, lambda gap, x: F.concat(gap, F.coalesce(x, F.lit("")))), "")).otherwise(text).alias(text_column)
    columns = [replaced if c == text_column else F.col(f"`{c}`") for c in docs.columns if c != count_column]
    count = [F.greatest(F.coalesce(F.size(values), F.lit(0)), F.lit(0)).cast("bigint").alias(count_column)] if count_column else []
    return listed.select(*columns, *count)
