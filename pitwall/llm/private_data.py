"""Surrogates for personal data, in Spark's own functions only.

E-mail addresses, payment cards, IPv4 addresses, phone numbers and names of
persons are replaced by made-up ones of the same type and format. A secret key
decides the replacement: the same entity gets the same surrogate in every
document, whatever its spelling (case, spaces and brackets), and two entities
never share one. Given names keep their gender and script. Every word of a surname
has a surrogate of its own, so a person keeps it with and without title or second
surname.

Odd input: NULL texts stay NULL, texts without personal data stay as they are.
Rows with one key may repeat. A NULL key is treated as one key of its own.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import stored

# Common given names by gender and script; each is replaced by another of its row.
GIVEN_NAMES = (
    "Anna Maria Emma Laura Julia Sarah Sophie Marie Elena Lucia Carmen Claire Camille Emily "
    "Olivia Alice Jane Mary Susan Karen Linda Barbara Heidi Ingrid Petra Sabine Isabel Teresa",
    "James John Robert Michael William David Thomas Peter Paul Daniel Hans Klaus Stefan Jan "
    "Pierre Jean Louis Antoine Carlos Juan Miguel Pablo Diego George Henry Frank Martin Lukas",
    "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана",
    "Иван Алексей Сергей Дмитрий Андрей Михаил Николай Владимир",
)
# Initials are replaced like given names.
INITIALS = tuple(" ".join(f"{letter}." for letter in letters) for letters in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"))
# Syllables from which surnames are made.
LATIN = "ba ber cor dan del fer gor han kel lan mar mon nor pal ren ros sal tan ver wil".split()
CYRILLIC = "ба бе вор дан дел гор кал лан мар мон нор пал рен рос сал тан вер вил зор лев".split()

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
CARD = r"(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]?\d{6}[ -]?\d{4,5})"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
# Three, three and four digits; pairs or an area code after a zero; and after a plus
# sign 8 to 15 digits in any groups, the last of two digits at least.
PHONE = (r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
         r"|0[1-9](?:[ .-]\d\d){4}|0[1-9]\d{1,3}[ /-]\d{6,8}"
         r"|\+\d(?:[ ./()-]{0,2}\d){7,14}(?<=\d\d))")
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora?)\.?"
INITIAL = r"\p{Lu}\."
# One word of a surname: McDonald, O'Brien, Schmidt-Meyer, d'Estaing.
SURNAME = r"(?:\p{L}['’])?\p{Lu}[\p{L}\p{M}]+(?:['’-]\p{Lu}[\p{L}\p{M}]*)*"
PARTICLE = (r"(?:(?:von|van|de|del|della|di|da|dos|du|ten|ter|bin|ibn) "
            r"(?:(?:der|den|dem|la|las|los|le) )?)")
GIVEN = rf"(?:{'|'.join(' '.join(GIVEN_NAMES).split())})"
FIRST = rf"(?:{GIVEN}(?:-{SURNAME})?|{INITIAL})"
# After a title or a known given name, up to three capitalised words belong to the name:
# given names that are not in the list and double surnames.
NAME = (rf"(?=\p{{Lu}})(?:(?:{TITLES} )+|(?={GIVEN}[ -]){FIRST} )(?:{FIRST} )*"
        rf"(?:{PARTICLE}?(?:{SURNAME}|{INITIAL}) ){{0,2}}{PARTICLE}?{SURNAME}")
# Words of a name that are no surname unless they end it.
NO_SURNAME = rf"^(?:{TITLES}|{INITIAL}|{GIVEN}|\p{{Ll}}+)$"
ENTITY = (rf"(?<![A-Za-z0-9._%+-]){EMAIL}"
          rf"|(?<![\w.+-])(?:{CARD}|{ADDRESS}|{PHONE})(?![\w-]|\.\d)"
          rf"|(?<!\p{{L}}){NAME}(?![\p{{L}}\p{{M}}])")


def given_name_swaps(key: str) -> dict[str, str]:
    """Every given name and initial with its surrogate: the next one of its row in an order that
    the key decides, so no two names share one and none stays."""
    swaps = {}
    for row in GIVEN_NAMES + INITIALS:
        names = sorted(row.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256"))
        swaps |= dict(zip(names, names[1:] + names[:1], strict=True))
    return swaps


def kind_of(entity: Column) -> Column:
    """Type of an entity, from its shape."""
    digits = F.length(F.regexp_replace(entity, r"\D", ""))
    return (F.when(entity.contains("@"), "email").when(entity.rlike(rf"^{ADDRESS}$"), "address")
            .when(entity.rlike(r"\p{L}"), "surname")
            .when((digits >= 13) & ~entity.startswith("+"), "card").otherwise("phone"))


def is_surname(word: Column, at: Column, words: Column) -> Column:
    """Whether a word of a person's name, the at-th from 0, is (part of) the surname."""
    return (at == F.size(words) - 1) | ~word.rlike(NO_SURNAME)


def parts(entity: Column) -> Column:
    """What of an entity gets surrogates: each word of a surname, or else all of it."""
    words = F.split(entity, " ")
    return F.when(kind_of(entity) == "surname", F.filter(
        words, lambda w, i: is_surname(w, i, words))).otherwise(F.array(entity))


def canonical(entity: Column) -> Column:
    """What all spellings of one entity share: an e-mail address or surname in lower
    case, a card's digits, a phone number's digits without country code and first zero."""
    digits = F.regexp_replace(entity, r"\D", "")
    kind = kind_of(entity)
    return (F.when(kind == "email", F.lower(entity)).when(kind == "address", entity)
            .when(kind == "surname", F.lower(F.translate(entity, "’", "'")))
            .when(kind == "card", digits).otherwise(F.regexp_replace(F.regexp_replace(
                F.regexp_replace(entity, COUNTRY_CODE, ""), r"\D", ""), "^0", "")))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """A made-up value of the same type, drawn from a keyed hash of the value."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 256)

    def draw(at: Column, below: int) -> Column:
        """A number below ``below`` from the at-th of 30 places of the digest."""
        return (F.conv(F.substr(digest, at % 30 * 2 + 1, F.lit(4)), 16, 10).cast("int") % below)

    def spelled(letters: str, number: Column) -> Column:
        return F.substr(F.lit(letters), number + 1, F.lit(1))

    characters = F.split(value, "")
    # Digits and letters are redrawn one by one, so length and signs stay.
    same_shape = F.array_join(F.transform(characters, lambda c, i: F.when(
        c.rlike("[0-9]"), draw(i, 10).cast("string")).when(
        c.rlike("[a-z]"), spelled("abcdefghijklmnopqrstuvwxyz", draw(i, 26))).otherwise(c)), "")
    ending = F.regexp_extract(value, r"\.[a-z]+$", 0)
    # Later attempts put letters in front, so there is always a free address.
    more = F.array_join(F.transform(F.slice(F.sequence(F.lit(0), F.lit(20)), 1, F.least(
        attempt, F.lit(20))), lambda i: spelled("abcdefghijklmnopqrstuvwxyz", draw(i + 9, 26))), "")
    email = F.concat(more, F.substr(same_shape, F.lit(1), F.length(value) - F.length(ending)),
                     ending)
    octets = F.concat_ws(".", (draw(F.lit(0), 223) + 1).cast("string"),
                         *[draw(F.lit(i), 256).cast("string") for i in (3, 7, 11)])
    # A card keeps its first digit and ends in a valid check digit.
    body = F.concat(F.substr(value, F.lit(1), F.lit(1)),
                    F.substr(same_shape, F.lit(2), F.length(value) - 2))

    def doubled(d: Column, i: Column) -> Column:
        twice = 2 * d.cast("int")
        return F.when((F.length(value) - i) % 2 == 0, twice - F.when(twice > 9, 9).otherwise(0)
                      ).otherwise(d.cast("int"))

    total = F.aggregate(F.transform(F.split(body, ""), doubled), F.lit(0), lambda a, b: a + b)
    card = F.concat(body, ((10 - total % 10) % 10).cast("string"))
    # Later attempts add syllables, so there is always a free surname.
    surname = F.array_join(F.transform(
        F.sequence(F.lit(0), F.least(attempt, F.lit(20)) + 3), lambda i: F.when(
            value.rlike(r"\p{IsCyrillic}"), F.get(F.array(*map(F.lit, CYRILLIC)), draw(i * 2, 20)))
        .otherwise(F.get(F.array(*map(F.lit, LATIN)), draw(i * 2, 20)))), "")
    return (F.when(kind == "email", email).when(kind == "address", octets)
            .when(kind == "card", card).when(kind == "surname", surname).otherwise(same_shape))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One distinct surrogate for each distinct (kind, value).

    A proposal that equals a real entity or an earlier surrogate, or that several
    entities share, is refused to all but the first of them; those left over try
    again with a new draw.
    """
    real = stored(entities.select("kind", "value").distinct(), "entities")
    done, waiting, attempt = None, real, 0
    while True:
        proposed = waiting.withColumn(
            "surrogate", surrogate(F.col("kind"), F.col("value"), F.lit(attempt), key))
        taken = real.select("kind", F.col("value").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("kind", "surrogate"))
        first = (proposed.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
                 .join(taken, ["kind", "surrogate"], "left_anti"))
        accepted = stored(first.select("kind", "value", "surrogate"), "surrogates")
        done = accepted if done is None else done.unionByName(accepted)
        waiting = waiting.join(accepted, ["kind", "value"], "left_anti")
        if waiting.isEmpty():
            return done
        attempt += 1


def render(entity: Column, replacement: Column) -> Column:
    """A surrogate in the format of the entity, or part of one, that it stands for."""
    kind = kind_of(entity)
    digits = F.length(F.regexp_replace(entity, r"\D", ""))
    skipped = digits - F.length(replacement)  # a phone number's country code stays

    def refill(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substr(entity, F.lit(1), i + 1), r"\D", "")) - skipped
        return F.when(c.rlike("[0-9]") & (place > 0), F.substr(replacement, place, F.lit(1))
                      ).otherwise(c)

    upper = entity == F.upper(entity)
    return (F.when(kind.isin("email", "surname") & upper, F.upper(replacement))
            .when(kind == "surname", F.initcap(replacement))
            .when(kind.isin("email", "address"), replacement)
            .otherwise(F.array_join(F.transform(F.split(entity, ""), refill), "")))


def replace_private_data(docs: DataFrame, secret: str, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Documents (key, text, n_entities) with surrogates in place of personal data.

    ``secret`` is the key of the replacement; who does not know it cannot trace a
    surrogate back.
    """
    given = F.create_map(*[F.lit(x) for pair in given_name_swaps(secret).items() for x in pair])
    pattern = F.lit(ENTITY)
    base = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    found = stored(
        base.select("doc_id", F.explode(F.array_distinct(
            F.regexp_extract_all(F.col("text"), pattern, 0))).alias("entity"))
        .select("doc_id", F.explode(parts(F.col("entity"))).alias("entity")).distinct()
        .select("doc_id", "entity", kind_of(F.col("entity")).alias("kind"),
                canonical(F.col("entity")).alias("value")), "found")
    named = found.join(assign_surrogates(found, secret), ["kind", "value"])
    by_document = (named.select("doc_id", F.struct("entity", render(
        F.col("entity"), F.col("surrogate")).alias("replacement")).alias("swap"))
        .groupBy("doc_id").agg(F.map_from_entries(F.collect_set("swap")).alias("swaps")))
    entities = F.regexp_extract_all(F.col("text"), pattern, 0)
    gaps = F.split(F.col("text"), ENTITY, -1)

    def replaced(entity: Column) -> Column:
        words = F.split(entity, " ")
        name = F.array_join(F.transform(words, lambda w, i: F.when(
            is_surname(w, i, words), F.element_at("swaps", w)).otherwise(
            F.coalesce(F.try_element_at(given, w), w))), " ")
        return F.when(kind_of(entity) == "surname", name).otherwise(F.element_at("swaps", entity))

    return (base.join(by_document.withColumnRenamed("doc_id", "of"),
                      base["doc_id"].eqNullSafe(F.col("of")), "left")
            .select("doc_id", F.when(F.col("swaps").isNull(), F.col("text")).otherwise(
                F.array_join(F.zip_with(gaps, entities, lambda gap, e: F.concat(
                    gap, F.coalesce(replaced(e), F.lit("")))), "")).alias("text"),
                    F.when(F.col("swaps").isNull(), 0).otherwise(F.size(entities)).cast("long")
                    .alias("n_entities")))
