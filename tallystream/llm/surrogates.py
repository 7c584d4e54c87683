"""Replacement of personal data by keyed surrogates of the same type and format.

Each person's address, number or name becomes another one that only the holder of the key can
derive again. All mentions of an entity get the same surrogate, written in the format of the
mention, and different entities get different ones: surrogates are checked against each other
and against all real entities, and drawn anew where they collide. DataFrame functions do all
of the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus, stored

_LOCAL = r"[\p{L}\p{N}._%+-]"
_MALE = "Mr|Herr|Señor|Sr|Monsieur|Don|г-н"
_FEMALE = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Doña|г-жа"
#: Patterns of personal data by type. Earlier ones win where several match.
PATTERNS = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)+",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w)(?!\.\d)",
    "phone": (
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)"
        r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)"
        r"|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])"
    ),
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w-])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "name": rf"(?<!\w)(?:{_MALE}|{_FEMALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_SYLLABLES = "ba be bi bo da de di do la le li lo ma me mi mo".split()


def _titled(text: Column) -> Column:
    """The text's names with titles, without a genitive's ending."""
    return F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)), lambda t: F.regexp_replace(t, "'s?$", ""))


def _pattern(titled: Column) -> Column:
    """``ANY``, and without their titles the names and surnames of a text's ``titled`` mentions."""
    full = F.transform(titled, lambda t: F.regexp_replace(t, r"^\S+ ", ""))
    names = F.array_distinct(F.concat(full, F.transform(full, lambda n: F.substring_index(n, " ", -1))))
    bare = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}_])(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return F.when(F.size(titled) > 0, bare).otherwise(F.lit(ANY))


def _kind(mention: Column) -> Column:
    whole = [(kind, F.regexp_like(mention, F.lit(f"^(?:{p})$"))) for kind, p in PATTERNS.items()]
    return F.coalesce(*(F.when(found, F.lit(kind)) for kind, found in whole), F.lit("name"))


def _entity(kind: Column, mention: Column) -> Column:
    """What all ways to write an entity have in common."""
    bare = F.upper(F.regexp_replace(mention, r"[^A-Za-z0-9]", ""))
    name = F.concat(F.when(mention.rlike(f"^(?:{_FEMALE})\\b"), "f ").otherwise("m "), F.regexp_replace(mention, r"^\S+ ", ""))
    return F.when(kind.isin("email"), F.lower(mention)).when(kind == "ip", mention).when(kind == "name", name).otherwise(bare)


def _digest(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that cannot be foretold without the key."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def _letters(digest: Column) -> Column:
    return F.translate(digest, "0123456789abcdef", "abcdefghikmnoprs")


def _word(digest: Column, syllables: int) -> Column:
    table = F.array(*(F.lit(s) for s in _SYLLABLES))
    return F.concat(*(F.get(table, F.conv(F.substring(digest, i + 1, 1), 16, 10).cast("int")) for i in range(syllables)))


def _surrogate(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    """Another entity of the same type, in the form that all of its mentions share."""
    tries = attempt.cast("string")
    own = _digest(key, kind, entity, tries)
    digits = F.translate(own, "abcdef", "135790")
    octets = [F.conv(F.substring(own, 2 * i + 1, 2), 16, 10).cast("int") for i in range(4)]
    address = F.concat_ws(".", (octets[0] % 223 + 1).cast("string"), *(o.cast("string") for o in octets[1:]))
    domain = _letters(_digest(key, F.lit("domain"), F.substring_index(entity, "@", -1)))
    email = F.concat(F.substring(_letters(own), 1, 12), F.lit("@"), F.substring(domain, 1, 8), F.lit(".example.com"))
    # Letters stay in an account number, which begins with a country; so does the first digit.
    number = F.concat(F.substring(entity, 1, 1), F.substring(digits, 2, 63))
    account = F.concat(F.substring(entity, 1, 2), F.substring(digits, 3, 62))
    words = F.split(F.substring(entity, 3, 1000), " ")
    female = entity.startswith("f ")
    given = F.concat(_word(_digest(key, F.lit("given"), F.element_at(words, 1), tries), 3), F.when(female, "na").otherwise("n"))
    family = _word(_digest(key, F.lit("family"), F.element_at(words, -1), tries), 5)
    name = F.initcap(F.when(F.size(words) > 1, F.concat_ws(" ", given, family)).otherwise(family))
    name = F.when(entity.rlike(r"\p{IsCyrillic}"), F.translate(name, "abdeilmonBDLM", "абдеилмонБДЛМ")).otherwise(name)
    return (
        F.when(kind == "email", email).when(kind == "ip", address).when(kind == "name", name)
        .when(kind == "account", F.substring(account, 1, 1000).substr(F.lit(1), F.length(entity)))
        .otherwise(number.substr(F.lit(1), F.length(entity)))
    )


def _in_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate with the signs and blanks of the mention."""
    gaps = F.split(mention, "[A-Za-z0-9]", -1)
    spread = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, surrogate.substr(i + 1, F.lit(1)))), "")
    title = F.concat(F.regexp_extract(mention, r"^(\S+ )", 1), surrogate)
    return F.when(kind.isin("email", "ip"), surrogate).when(kind == "name", title).otherwise(spread)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for distinct ``entities`` (kind, entity), all surrogates distinct.

    Of entities that drew the same surrogate the smallest keeps it; the others, and those that
    drew a real entity, draw again until no collision is left.
    """
    real = stored(entities.select("kind", "entity").distinct(), "personal-entities")
    left, settled, attempt = real, [], 0
    while attempt == 0 or not left.isEmpty():
        drawn = left.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("entity"), F.lit(attempt)))
        taken = reduce(DataFrame.unionByName, [t.select("kind", "surrogate") for t in settled], real.select("kind", F.col("entity").alias("surrogate")))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).join(taken, ["kind", "surrogate"], "left_anti")
        settled.append(stored(first, "surrogates"))
        left = stored(left.join(settled[-1], ["kind", "entity"], "left_anti"), "open-entities")
        attempt += 1
    return reduce(DataFrame.unionByName, settled)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` with surrogates in ``text``, plus ``n_replaced``: how many mentions it had.

    A person named with a title is also replaced where the same text has the name or surname alone.
    Texts without personal data are unchanged; null stays null. The same key gives the same
    surrogates wherever none collide. Ids may be null or repeat. A column named like the added
    one is replaced.
    """
    docs = docs.drop("n_replaced")
    names = docs.columns
    found = docs.select(F.col(id).alias("__id"), F.xxhash64(text).alias("__text"), F.col(text).alias("__body"), _titled(F.col(text)).alias("__titled"))
    found = found.select("__id", "__text", "__titled", F.regexp_extract_all("__body", _pattern(F.col("__titled")), F.lit(0)).alias("__all"))
    mentions = found.where(F.size("__all") > 0).dropDuplicates(["__id", "__text"]).select("__id", "__text", "__titled", F.posexplode("__all").alias("__at", "__mention"))
    mentions = mentions.withColumn("kind", _kind(F.col("__mention")))
    alone = (F.col("kind") == "name") & ~F.regexp_like("__mention", F.lit(f"^(?:{PATTERNS['name']})$"))
    person = F.get(F.filter("__titled", lambda t: t.endswith(F.concat(F.lit(" "), F.col("__mention")))), F.lit(0))
    mentions = mentions.withColumn("__person", F.when(alone, person))
    mentions = stored(mentions.withColumn("entity", _entity(F.col("kind"), F.coalesce("__person", "__mention"))), "personal-mentions")
    untitled = F.when(F.col("__mention").contains(" "), F.col("surrogate")).otherwise(F.substring_index("surrogate", " ", -1))
    new = F.when(F.col("__person").isNotNull(), untitled).otherwise(_in_format(F.col("kind"), F.col("__mention"), F.col("surrogate")))
    written = mentions.join(assign_surrogates(mentions, key), ["kind", "entity"]).select(
        "__id", "__text", "__titled", F.struct("__at", new.alias("__new")).alias("__swap")
    )
    swaps = stored(written.groupBy("__id", "__text").agg(F.array_sort(F.collect_list("__swap")).alias("__swaps"), F.first("__titled").alias("__titled")), "replacements")
    rows = docs.withColumns({"__row_id": F.col(id), "__row_text": F.xxhash64(text)})
    # A merge join at every size, so that a run's needs follow its input.
    rows = rows.join(swaps.hint("merge"), F.col("__row_id").eqNullSafe(F.col("__id")) & (F.col("__row_text") == F.col("__text")), "left")
    between = F.split(text, _pattern(F.col("__titled")), -1)
    whole = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(F.col("__swaps.__new"), i), F.lit("")))), "")
    changed = F.when(F.col("__swaps").isNull(), F.col(text)).otherwise(whole)
    return rows.select(
        *(changed.alias(text) if n == text else F.col(n) for n in names),
        F.when(F.col("__swaps").isNull(), 0).otherwise(F.size("__swaps")).cast("long").alias("n_replaced"),
    )


def private_documents(spark: SparkSession, folder: str, key: str = "change-me") -> DataFrame:
    """Every document with its personal data replaced. Set ``key`` to a secret of your own."""
    return replace_personal_data(read_corpus(spark, folder, "documents").select("doc_id", "text"), key)
