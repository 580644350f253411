"""Spellings of one customer's name, so that repeat business is counted once.

Two spellings belong to one customer when they have the same words in any order, whatever their case,
accents and punctuation, or when the words become the same once each name leaves out at most one letter
of a word of six letters or more. That covers a missing, extra, wrong or swapped letter; short words and
initials must agree, since they tell people apart. A rare name joins the most common of the names that are
one letter away, and goes with it if that one joins another.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoledger.session import run_folder

LONG_WORD = 6
# Letters that Unicode does not split into a base letter and an accent.
_WHOLE_LETTERS = {"ł": "l", "ø": "o", "đ": "d", "ħ": "h", "ı": "i"}
_ACCENTED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xE0, 0x250)) if unicodedata.decomposition(c)[:1] not in ("", "<")}
_PLAIN = _ACCENTED | _WHOLE_LETTERS


def name_words(name: Column) -> Column:
    """The words of a name in alphabetical order, in lower case and without accents."""
    plain = F.regexp_replace(F.translate(F.lower(name), "".join(_PLAIN), "".join(_PLAIN.values())), r"\p{M}", "")
    return F.sort_array(F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda word: word != ""))


def _one_letter_less(words: str) -> Column:
    """The words as one text, and every text that leaves out one letter of a long word without digits."""
    return F.expr(f"""
        concat(array(array_join({words}, ' ')), flatten(transform({words}, (word, at) ->
            if(length(word) < {LONG_WORD} or word rlike '[0-9]', array(), transform(sequence(1, length(word)), i -> array_join(sort_array(concat(
                slice({words}, 1, at),
                array(concat(substring(word, 1, i - 1), substring(word, i + 1))),
                slice({words}, at + 2, size({words})))), ' '))))))""")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, written once for all later steps."""
    path = run_folder(rows.sparkSession, "customer-names")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _placed(names: DataFrame) -> DataFrame:
    """(words, place): the names numbered from the rarest to the most common, equals by their words."""
    return _stored(names.orderBy("purchases", "words").select("words", F.monotonically_increasing_id().alias("place")))


def more_common_names(names: DataFrame) -> DataFrame:
    """(place, main): every name that is one letter away from a more common one, with the most common of those.

    ``names`` has words and place, a number that is higher the more common the name is.
    """
    # Long names take most of the time and tend to be rare, so the names are dealt out anew.
    dealt = names.repartition(4 * names.sparkSession.sparkContext.defaultParallelism, "place")
    texts = dealt.select("place", F.explode(F.array_distinct(_one_letter_less("words"))).alias("text"))
    # A name has many texts, so they are shuffled once and as two numbers each. Every text points to its most
    # common name only, so a text that many names share makes no pairs.
    texts = texts.select("place", F.xxhash64("text").alias("text"))
    pointed = texts.withColumn("main", F.max("place").over(Window.partitionBy("text")))
    return pointed.where("main > place").groupBy("place").agg(F.max("main").alias("main"))


def _main_names(names: DataFrame) -> DataFrame:
    """(place, main): for names one letter away from a more common one, the most common they lead to."""
    links = _stored(more_common_names(names))
    while True:  # links lead to ever more common names, so following them ends; each round doubles the reach
        onward = links.select(F.col("place").alias("main"), F.col("main").alias("next"))
        followed = links.join(onward, "main", "left")
        followed = _stored(followed.select("place", F.coalesce("next", "main").alias("main"), F.col("next").isNotNull().alias("moved")))
        links = followed.select("place", "main")
        if followed.where("moved").isEmpty():
            return links


def matched_customers(sales: DataFrame) -> DataFrame:
    """Every spelling of the customers that have more than one.

    ``sales`` has customer_name and purchases (a count; rows of one name are added up). Columns: customer
    (the most common spelling, of equals the shortest), spelling, purchases, customer_purchases, and matched_by: ``words`` when the
    spelling has the words of ``customer``, else ``letter``. Names without letters or digits are left out.
    """
    spelled = sales.groupBy(F.trim("customer_name").alias("spelling")).agg(F.sum("purchases").alias("purchases"))
    spelled = _stored(spelled.withColumn("words", name_words(F.col("spelling"))).where(F.size("words") > 0))
    names = _placed(spelled.groupBy("words").agg(F.sum("purchases").alias("purchases")))
    mains = names.join(_main_names(names), "place", "left").select("words", "place", F.coalesce("main", "place").alias("main"))
    placed = spelled.join(mains, "words").select("spelling", "purchases", "main", (F.col("place") == F.col("main")).alias("is_main"))
    customers = placed.groupBy("main").agg(
        # The name that others lead to gives the customer's spelling.
        F.max_by("spelling", F.struct("is_main", "purchases", -F.length("spelling"), "spelling")).alias("customer"),
        F.sum("purchases").alias("customer_purchases"),
        F.count("*").alias("spellings"),
    ).where("spellings > 1")
    matched_by = F.when(F.col("is_main"), F.lit("words")).otherwise(F.lit("letter"))
    return placed.join(customers, "main").select(
        "customer", "spelling", "purchases", "customer_purchases", matched_by.alias("matched_by")
    )
