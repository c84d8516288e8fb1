"""Personal data replaced by surrogates of the same kind and format.

Mail addresses, telephone and card numbers, network addresses and titled names
are found by pattern. An entity is its kind and its value without formatting, so
one number written in two ways stays one person. Its surrogate comes from a
keyed hash. Surrogates of different entities that collide, with each other or
with a real value, are drawn again until all are distinct. Digits take the
places of digits. First and last names have surrogates of their own, which keep
the title's gender and the script, so a document's other mentions of a titled
person, by full name or surname, get the matching parts.
Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.session import cut_lineage, read_table

#: Patterns by kind, most specific first.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)",
    "national": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "local": r"(?<![\w+(-])(?:(?:1[ .-]?)?\(\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]?\d{2}){4}|(?=(?:[ /-]?\d){9,12}(?![\w-]))0\d{1,4}[ /-]\d{3,8}(?:[ -]?\d{2,5}){0,3})(?![\w-])",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_FEMALE_TITLE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа)\b"
#: First and last names by gender and script.
FEMALE, MALE, LAST = ("Anna", "Clara", "Elena", "Ida", "Julia", "Laura", "Maria", "Nora", "Paula", "Sofia"), ("Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Oscar", "Simon"), ("Albers", "Brandt", "Castell", "Dorn", "Ferrand", "Keller", "Lorens", "Moreau", "Sander", "Winter")
CYRILLIC_FEMALE, CYRILLIC_MALE, CYRILLIC_LAST = ("Анна", "Вера", "Елена", "Ольга"), ("Антон", "Борис", "Иван", "Павел"), ("Бондаренко", "Коваленко", "Савченко", "Ткаченко")

#: Sixteen syllables by script. Names that are drawn again are built from more of them each time, so free ones never run out.
SYLLABLES, CYRILLIC_SYLLABLES = tuple("ba de fi go ha ke li mo na pe ri so ta ve wi zo".split()), tuple("ба де фи го ха ке ли мо на пе ри со та ве ви зо".split())


def _kind(value: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _plain(kind: str, value: Column) -> Column:
    """The value without its formatting."""
    return (
        F.when(F.col(kind) == "mail", F.lower(value))
        .when(F.col(kind) == "address", value)
        .otherwise(F.regexp_replace(value, r"\D", ""))
    )


def _picked(names: tuple[str, ...], digest: Column, at: int) -> Column:
    return F.element_at(F.array(*map(F.lit, names)), (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") % len(names) + 1).cast("int"))


def _built(syllables: tuple[str, ...], digest: Column) -> Column:
    """A name of three syllables at the second attempt, and two more at each later one."""
    digits = F.split(F.substring(digest, F.lit(17), F.least(2 * F.col("attempt") + 1, F.lit(47))), "")
    return F.initcap(F.array_join(F.transform(digits, lambda d: F.element_at(F.array(*map(F.lit, syllables)), (F.conv(d, 16, 10).cast("int") + 1))), ""))


def _drawn(secret: str) -> Column:
    """A surrogate for columns kind, plain and attempt, without formatting."""
    digest = F.sha2(F.concat_ws("|", F.lit(secret), "kind", "plain", "attempt"), 256)
    number = lambda at, size: F.conv(F.substring(digest, at, size), 16, 10)
    digits = F.concat(*(F.right(F.concat(F.lit("0" * 9), number(at, 12)), F.lit(9)) for at in (1, 13, 25)))
    cyrillic = F.col("plain").rlike(r"\p{IsCyrillic}")

    def name(latin: tuple[str, ...], slavic: tuple[str, ...], latin_end: str = "", slavic_end: str = "") -> Column:
        first = F.when(cyrillic, _picked(slavic, digest, 1)).otherwise(_picked(latin, digest, 1))
        later = F.when(cyrillic, F.concat(_built(CYRILLIC_SYLLABLES, digest), F.lit(slavic_end))).otherwise(F.concat(_built(SYLLABLES, digest), F.lit(latin_end)))
        return F.when(F.col("attempt") == 0, first).otherwise(later)

    return (
        F.when(F.col("kind") == "mail", F.concat(F.lit("user."), F.substring(digest, 1, 10), F.lit("@example."), F.regexp_extract("plain", r"[^.]+$", 0)))
        .when(F.col("kind") == "address", F.concat_ws(".", F.lit("10"), *(number(at, 8).cast("long") % 256 for at in (1, 9, 17))))
        .when(F.col("kind") == "last", name(LAST, CYRILLIC_LAST))
        .when(F.col("kind") == "female", name(FEMALE, CYRILLIC_FEMALE, "na", "на"))
        .when(F.col("kind") == "male", name(MALE, CYRILLIC_MALE, "n", "н"))
        .otherwise(F.left(digits, F.length("plain")))
    )


def draw_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """A distinct surrogate for each entity (kind, plain): kind, plain, drawn.

    Where a surrogate equals a real value or that of another entity, the entity
    that sorts first keeps it and the others are drawn again.
    """
    entities = cut_lineage(entities.select("kind", "plain").distinct())
    waiting = entities.withColumn("attempt", F.lit(0)).withColumn("drawn", _drawn(secret))
    settled = None
    while True:
        firsts = waiting.groupBy("kind", "drawn").agg(F.min("plain").alias("plain"))
        firsts = firsts.join(entities.select("kind", F.col("plain").alias("drawn")), ["kind", "drawn"], "left_anti")
        if settled is not None:
            firsts = firsts.join(settled.select("kind", "drawn"), ["kind", "drawn"], "left_anti")
        settled = cut_lineage(firsts.select("kind", "plain", "drawn") if settled is None else settled.unionByName(firsts.select("kind", "plain", "drawn")))
        waiting = cut_lineage(waiting.join(settled, ["kind", "plain"], "left_anti").withColumn("attempt", F.col("attempt") + 1).withColumn("drawn", _drawn(secret)))
        if waiting.isEmpty():
            return settled


def _formatted(kind: Column, original: Column, drawn: Column) -> Column:
    """The surrogate in the original's format: its digits one by one where the original has digits."""
    letters = F.split(original, "")
    places = F.transform(letters, lambda c, i: F.when(c.between("0", "9"), F.substring(drawn, F.lit(1) + F.length(F.regexp_replace(F.left(original, i), r"\D", "")), F.lit(1))).otherwise(c))
    return F.when(kind.isin("phone", "national", "card", "local"), F.array_join(places, "")).otherwise(drawn)


def _parts(kind: Column, original: Column) -> Column:
    """What gets a surrogate: the value itself, or the first and last name of a titled person."""
    names = F.slice(F.split(original, " "), 2, 2)
    gender = F.when(original.rlike(_FEMALE_TITLE), "female").otherwise("male")
    part = lambda kind, plain: F.struct(kind.alias("kind"), plain.alias("plain"))
    named = F.transform(names, lambda name, i: part(F.when(i + 1 == F.size(names), "last").otherwise(gender), name))
    return F.when(kind == "name", named).otherwise(F.array(part(kind, _plain("kind", original))))


def _renamed(mention: Column, surrogates: Column) -> Column:
    """A mention of a person, with or without title, with surrogates for its names."""
    words = F.split(mention, " ")
    kinds = F.when(mention.rlike(_FEMALE_TITLE), F.array(F.lit("female "), F.lit("male "))).otherwise(F.array(F.lit("male "), F.lit("female ")))
    first = lambda w: F.coalesce(surrogates[F.concat(kinds[0], w)], surrogates[F.concat(kinds[1], w)], w)
    return F.array_join(F.transform(words, lambda w, i: F.when(i + 1 == F.size(words), F.coalesce(surrogates[F.concat(F.lit("last "), w)], w)).otherwise(first(w))), " ")


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """The documents with surrogates in their texts, and a column n_replaced.

    Other columns stay as they are, except that n_chars, if there is one,
    follows the new text. A null text stays null. Repeated doc_ids are replaced
    alike. Documents without personal data are never shuffled.
    """
    names = docs.columns
    found = F.regexp_extract_all("text", F.lit(_ANY), 0)
    located = docs.where(F.col("text").rlike(_ANY)).select("doc_id", F.explode(found).alias("original")).distinct()
    located = located.withColumn("kind", _kind(F.col("original")))
    located = cut_lineage(located.select("doc_id", "original", F.explode(_parts(F.col("kind"), F.col("original"))).alias("part")).select("doc_id", "original", "part.*"))
    drawn = draw_surrogates(located, secret)
    named = F.col("kind").isin("last", "female", "male")
    # Names are listed by kind and word, other values as they stand in the text.
    key = F.when(named, F.concat_ws(" ", "kind", "plain")).otherwise(F.col("original"))
    replaced = located.join(drawn, ["kind", "plain"]).withColumn("entry", F.struct(key, _formatted(F.col("kind"), F.col("original"), F.col("drawn"))))
    words = lambda last: F.array_join(F.array_sort(F.collect_set(F.when(named & ((F.col("kind") == "last") == last), F.col("plain")))), "|")
    lists = replaced.groupBy("doc_id").agg(F.map_from_entries(F.collect_set("entry")).alias("surrogates"), words(True).alias("last"), words(False).alias("first"))
    # The document's own persons are also found without a title.
    first = F.when(F.col("first") != "", F.concat(F.lit("(?:(?:"), "first", F.lit(") )?"))).otherwise("")
    mentions = F.when(F.col("last") != "", F.concat(F.lit(rf"{_ANY}|(?<!\p{{L}})"), first, F.lit("(?:"), "last", F.lit(r")(?!\p{L})"))).otherwise(_ANY)
    lists = lists.select(F.col("doc_id").alias("own_id"), "surrogates", mentions.alias("pattern"))

    touched = docs.where(F.col("text").rlike(_ANY)).select(F.struct(*names).alias("doc"), F.col("doc_id").alias("own_id")).join(lists, "own_id")
    touched = touched.withColumn("gaps", F.split("doc.text", F.col("pattern"), -1)).withColumn("found", F.regexp_extract_all("doc.text", F.col("pattern"), 0))
    new = F.transform("found", lambda x: F.coalesce(F.col("surrogates")[x], _renamed(x, F.col("surrogates"))))
    parts = F.zip_with("gaps", new, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    touched = touched.select("doc", F.array_join(parts, "").alias("text"), F.size("found").alias("n_replaced"))
    columns = [F.col("text") if c == "text" else F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"doc.`{c}`").alias(c) for c in names]
    untouched = docs.where(~F.coalesce(F.col("text").rlike(_ANY), F.lit(False)))
    return touched.select(*columns, "n_replaced").unionByName(untouched.withColumn("n_replaced", F.lit(0)))


def documents_without_personal_data(spark: SparkSession, data_dir: str, secret: str = "replace this key in production") -> DataFrame:
    """All documents with surrogates for personal data: doc_id, text, n_replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret)
