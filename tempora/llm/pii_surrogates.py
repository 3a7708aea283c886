"""Personal data replaced by surrogates.

E-mail and IP addresses, payment card and telephone numbers and names behind a
form of address are found in whole texts. Each is replaced by a surrogate of
its own type that depends on a secret key and the entity alone, so mentions of
one entity stay mentions of one surrogate in the whole corpus.

* Numbers are permuted: two keyed halves are added to each other in turn (a
  Feistel network), so different numbers stay different. The written form
  stays, a card number keeps its first digit and passes the check-digit test
  if and only if it did before.
* Words (names, parts of addresses) are spelled from a keyed hash with
  syllables of the same script, the same capitals and, for given names, an
  ending for the gender of the form of address. Before texts are written, all
  words of the corpus are checked for collisions; while there are any, the
  surrogates get another syllable.

All of it runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
IP = r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])"
CARD = r"(?<![\p{L}\p{N}])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\p{L}\p{N}])"
#: With a + the number of digits decides, however they are grouped.
INTERNATIONAL = r"(?<![\p{L}\p{N}])\+(?:1(?:[ .()/-]{0,3}[0-9]){10}|[2-9](?:[ .()/-]{0,3}[0-9]){7,14})(?![\p{L}\p{N}])"
NATIONAL = r"(?<![\p{L}\p{N}])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{4}(?![\p{L}\p{N}])"
PHONE = f"{INTERNATIONAL}|{NATIONAL}"
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
HE = r"Mr|Herrn?|Monsieur|Señor|господин"
SHE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|госпожа"
NAME_WORD = r"\p{Lu}[\p{L}'’-]++"
PERSON = rf"(?<![\p{{L}}\p{{N}}])(?:{HE}|{SHE})\.? {NAME_WORD}(?: {NAME_WORD})?"
#: In this order, where several fit at one place.
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "person": PERSON}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())

LATIN = ["".join((c, v)) for c in "bdfgklmnprstvz" for v in "aeiou"][:64]
CYRILLIC = ["".join((c, v)) for c in "бвгдзклмнпрстф" for v in "аеиоу"][:64]
SYLLABLES = 6
MOST_SYLLABLES = 10
ROUNDS = 4


def _keyed(key: str, *parts: Column | str, bits: int = 60) -> Column:
    """Whole number below 2**bits from a keyed SHA-256."""
    text = F.concat_ws("\x1f", F.lit(key), *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, bits // 4), 16, 10).cast("long")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def permuted_pair(key: str, label: str, pair: Column, lefts: Column, rights: Column) -> Column:
    """Keyed permutation of all pairs (a struct of left and right) with
    left < lefts and right < rights."""

    def turn(state: Column, i: Column) -> Column:
        even, turn_text = i % 2 == 0, i.cast("string")
        added = _keyed(key, label, turn_text, F.when(even, state["right"]).otherwise(state["left"]).cast("string"))
        return F.struct(
            F.when(even, F.pmod(state["left"] + F.pmod(added, lefts), lefts)).otherwise(state["left"]).alias("left"),
            F.when(even, state["right"]).otherwise(F.pmod(state["right"] + F.pmod(added, rights), rights)).alias("right"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), pair, turn)


def permuted_digits(key: str, label: str, digits: Column) -> Column:
    """Another string of as many digits (two or more), different for different
    strings."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    lefts, rights = (F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long") for n in (half, size - half))
    pair = F.struct(F.substr(digits, F.lit(1), half).cast("long").alias("left"), F.substr(digits, half + 1).cast("long").alias("right"))
    return _let(permuted_pair(key, label, pair, lefts, rights), lambda p: F.concat(F.lpad(p["left"].cast("string"), half, F.lit("0")), F.lpad(p["right"].cast("string"), size - half, F.lit("0"))))


def _check_sum(digits: Column) -> Column:
    """Sum of the card check-digit test, modulo 10."""

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.pmod(F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add), F.lit(10))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _written_like(text: Column, digits: Column) -> Column:
    """``digits`` in the places that digits have in ``text``."""

    def put(state: Column, c: Column) -> Column:
        number = c.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(number, F.substr(digits, state["at"], F.lit(1))).otherwise(c)).alias("text"),
            (state["at"] + number.cast("int")).alias("at"),
        )

    return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), put, lambda s: s["text"])


def _word(key: str, label: str, word: Column, size: int, ending: Column | None = None) -> Column:
    """Surrogate of a word: ``size`` syllables of its script, its capitals."""
    cyrillic = word.rlike(r"\p{IsCyrillic}")

    def spelled(syllables: list[str]) -> Column:
        own = F.array(*map(F.lit, syllables))
        return _let(_keyed(key, label, F.lower(word)), lambda n: F.concat(*[own[F.pmod(F.shiftright(n, 6 * i), F.lit(64)).cast("int")] for i in range(size)]))

    text = F.when(cyrillic, spelled(CYRILLIC)).otherwise(spelled(LATIN))
    text = text if ending is None else F.concat(text, ending)
    capital = F.substr(word, F.lit(1), F.lit(1)).rlike(r"\p{Lu}")
    shaped = _let(text, lambda t: F.when((F.length(word) > 1) & (F.upper(word) == word), F.upper(t)).when(capital, F.initcap(t)).otherwise(t))
    return F.when(word.isNotNull(), shaped)


def _email_words(found: Column) -> list[tuple[str, Column]]:
    return [("address", found), ("domain", F.substring_index(found, "@", -1))]


def _person_words(found: Column) -> list[tuple[str, Column]]:
    """Given name (only if there are two names), by gender, and last name."""
    words = F.split(found, " ")
    she = found.rlike(f"^(?:{SHE})")
    given = F.when(F.size(words) > 2, words[1])
    return [("she", F.when(she, given)), ("he", F.when(~she, given)), ("last", F.element_at(words, -1))]


def _given(key: str, label: str, word: Column, size: int) -> Column:
    cyrillic = word.rlike(r"\p{IsCyrillic}")
    ending = F.when(cyrillic, F.lit("на" if label == "she" else "н")).otherwise(F.lit("na" if label == "she" else "n"))
    return _word(key, label, word, size, ending)


def surrogate(found: Column, key: str, size: int = SYLLABLES) -> Column:
    """Surrogate of one entity, as found by ``KINDS``."""
    (_, address), (_, domain) = _email_words(found)
    email = F.concat(_word(key, "address", F.lower(address), size), F.lit("@"), _word(key, "domain", F.lower(domain), size), F.lit(".example"))

    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("long"))
    halves = _let(octets, lambda o: F.struct((o[0] * 256 + o[1]).alias("left"), (o[2] * 256 + o[3]).alias("right")))
    moved = permuted_pair(key, "ip", halves, F.lit(65536).cast("long"), F.lit(65536).cast("long"))
    ip = _let(moved, lambda p: F.concat_ws(".", *[x.cast("string") for n in (p["left"], p["right"]) for x in (F.shiftright(n, 8), F.pmod(n, F.lit(256)))]))

    def other_card(digits: Column) -> Column:
        body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), permuted_digits(key, "card", F.substr(digits, F.lit(2), F.length(digits) - 2)))
        return _let(body, lambda b: F.concat(b, F.pmod(_check_sum(digits) - _check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))

    card = _let(_let(_digits(found), other_card), lambda digits: _written_like(found, digits))

    # The country code stays; one number written with and without it keeps
    # one surrogate.
    def other_phone(digits: Column) -> Column:
        country = F.length(F.regexp_extract(digits, COUNTRY, 0))
        kept = F.when(found.startswith("+"), country).otherwise(F.greatest(F.length(digits) - 10, F.lit(0)))
        return F.concat(F.substr(digits, F.lit(1), kept), permuted_digits(key, "phone", F.substr(digits, kept + 1)))

    phone = _let(_let(_digits(found), other_phone), lambda digits: _written_like(found, digits))

    words = F.split(found, " ")
    (_, she), (_, he), (_, last_name) = _person_words(found)
    person = F.concat_ws(" ", words[0], _given(key, "she", she, size), _given(key, "he", he, size), _word(key, "last", last_name, size))
    by_kind = {"email": email, "ip": ip, "card": card, "phone": phone, "person": person}
    return reduce(lambda rest, k: F.when(found.rlike(f"^(?:{KINDS[k]})$"), by_kind[k]).otherwise(rest), reversed(by_kind), found)


def words_collide(entities: DataFrame, key: str, size: int) -> bool:
    """Whether two different words of the entities (column ``found``) have one
    surrogate. Case does not make words different."""
    found = F.col("found")
    email, person = found.contains("@"), ~found.contains("@") & found.rlike(r"^\p{L}")
    words = [(F.when(email, w), label, _word(key, label, F.lower(w), size)) for label, w in _email_words(found)]
    words += [(F.when(person, w), label, F.lower(_word(key, label, w, size))) for label, w in _person_words(found)]
    rows = F.array(*[F.struct(F.lower(w).alias("word"), F.lit(label).alias("label"), s.alias("surrogate")) for w, label, s in words])
    spelled = entities.select(F.inline(rows)).where("word is not null").distinct()
    return not spelled.groupBy("label", "surrogate").agg(F.count("*").alias("n")).where("n > 1").isEmpty()


def _names(persons: Column, text: Column, key: str, size: int) -> Column:
    """Words of the persons' names with their surrogates, and whether the word
    alone stands for the person: not if the text also has it in lower case."""

    def in_text(word: Column) -> Column:
        return F.concat(F.lit(r"(?<![\p{L}\p{N}.@_-])"), F.lower(word), F.lit(r"(?![\p{L}\p{N}@_-]|\.\p{L})"))

    def words(person: Column) -> Column:
        own, other = F.split(person, " "), F.split(surrogate(person, key, size), " ")
        pairs = F.arrays_zip(F.slice(own, 2, 2).alias("word"), F.slice(other, 2, 2).alias("surrogate"))
        return F.transform(pairs, lambda p: F.struct(p["word"].alias("word"), p["surrogate"].alias("surrogate"), (~F.rlike(text, in_text(p["word"]))).alias("alone")))

    return F.flatten(F.transform(F.array_distinct(persons), words))


def _mentions(persons: Column, names: Column) -> Column:
    """Pattern of all entities and of the names without a form of address."""
    full = F.filter(F.transform(persons, lambda p: F.regexp_replace(p, r"^\S+ ", "")), lambda n: n.contains(" "))
    single = F.transform(F.filter(names, lambda n: n["alone"]), lambda n: n["word"])
    known = F.array_distinct(F.concat(full, single))
    return F.when(F.size(known) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(known, "|"), F.lit(r")(?![\p{L}\p{N}])"))).otherwise(F.lit(ANY))


def replace_pii(docs: DataFrame, key: str, text_column: str = "text", into: str = "n_entities") -> DataFrame:
    """The rows of ``docs`` with every entity in the text replaced, and
    ``into``, the number of replaced entities (0 for a null text, which stays
    null). Names found behind a form of address are replaced wherever the same
    text mentions them. Texts without entities stay as they are. A column that is already
    called ``into`` is replaced. The same key gives the same surrogates for as
    long as they need the same number of syllables.
    """
    text = F.col(text_column)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    worded = F.filter(found, lambda x: ~x.rlike("^[0-9+(]") | x.contains("@"))
    entities = docs.select(F.explode(worded).alias("found")).distinct()
    size = SYLLABLES
    while words_collide(entities, key, size):
        size += 1
        if size > MOST_SYLLABLES:
            raise ValueError("different entities would share a surrogate; choose another key")
    # Only texts with persons are searched again, for other mentions of them.
    persons = F.filter("_found", lambda x: x.rlike(f"^(?:{PERSON})$"))
    marked = docs.withColumn("_found", found).withColumn("_persons", persons)
    some = F.size("_persons") > 0
    named = marked.withColumn("_names", F.when(some, _names(F.col("_persons"), text, key, size)))
    named = named.withColumn("_any", F.when(some, _mentions(F.col("_persons"), F.col("_names"))))
    named = named.withColumn("_found", F.when(some, F.regexp_extract_all(text, F.col("_any"), F.lit(0))).otherwise(F.col("_found")))
    between = F.when(some, F.split(text, F.col("_any"), -1)).otherwise(F.split(text, ANY, -1))
    split = named.withColumn("_between", F.when(F.size("_found") > 0, between))

    def other(x: Column) -> Column:
        def word(w: Column) -> Column:
            return F.filter("_names", lambda n: n["word"] == w)[0]["surrogate"]

        mention = some & x.rlike(rf"^{NAME_WORD}(?: {NAME_WORD})?$") & F.forall(F.split(x, " "), lambda w: F.exists("_names", lambda n: n["word"] == w))
        return F.when(mention, F.array_join(F.transform(F.split(x, " "), word), " ")).otherwise(surrogate(x, key, size))

    replaced = F.array_join(F.zip_with("_between", F.transform("_found", other), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    counted = F.greatest(F.size(F.coalesce("_found", F.array())), F.lit(0)).cast("long")
    return split.withColumn(text_column, F.when(F.size("_found") > 0, replaced).otherwise(text)).withColumn(into, counted).drop("_found", "_between", "_persons", "_names", "_any")
