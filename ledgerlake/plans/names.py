"""One person under several spellings: names that differ by a single typing error are grouped.

Names are never compared pair by pair. Two texts differ by one replaced character if they are
equal once that place is blanked out, and by one inserted character if removing it from the longer
gives the shorter. So every form of a name is looked up by its blanked-out and shortened
versions, and equal versions are links, without any further test.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import is_blank
from ledgerlake.operators.components import connected_groups
from ledgerlake.sources.sinks import stored

# Accented Latin capitals and the letters under their accents.
ACCENTED = {c: base for c in map(chr, range(0xC0, 0x250)) if (base := unicodedata.normalize("NFD", c)[0]) != c and c == c.upper()}
BLANKED = "\x00"


def compared_form(name: str | Column) -> Column:
    """A name in upper case without accents, outer spaces and repeated spaces."""
    plain = F.translate(F.upper(name), "".join(ACCENTED), "".join(ACCENTED.values()))
    return F.trim(F.regexp_replace(F.regexp_replace(plain, r"\p{Mn}", ""), " +", " "))


def document_names(advances: DataFrame, reports: DataFrame) -> DataFrame:
    """The distinct names on both kinds of documents, without blank ones."""
    names = advances.select(F.col("nombreempleado").alias("nombre")).unionByName(reports.select(F.col("nombreempleado").alias("nombre")))
    return names.where(~is_blank("nombre")).distinct()


def _one_edit_links(forms: DataFrame) -> DataFrame:
    """Links (a, b) that connect all forms within one inserted, removed or replaced character of each other."""
    places = F.sequence(F.lit(1), F.length("forma"))

    def with_place(filler: str):
        return F.transform(places, lambda i: F.concat(
            F.substring("forma", F.lit(1), i - 1), F.lit(filler), F.substring("forma", i + 1, F.length("forma"))))

    # All forms that are equal with one place blanked out differ from each other in that place only: the smallest links them.
    replaced = forms.select("forma", F.explode(with_place(BLANKED)).alias("version")).groupBy("version").agg(
        F.min("forma").alias("b"), F.collect_set("forma").alias("formas")).where(F.size("formas") > 1)
    shorter = forms.select(F.col("forma").alias("a"), F.explode(F.array_distinct(with_place(""))).alias("b"))
    return replaced.select(F.explode("formas").alias("a"), "b").unionByName(shorter.join(forms.select(F.col("forma").alias("b")), "b", "left_semi"))


def name_spellings(names: DataFrame) -> DataFrame:
    """Every distinct name (``nombre``) with the smallest name of its group and the group's size.

    Names belong together if their compared forms are equal or one typing error apart, also through others.
    Different people with such names share a group.
    """
    forms = stored(names.select("nombre", compared_form("nombre").alias("forma")), "name-forms")
    groups = connected_groups(_one_edit_links(forms.select("forma").distinct()))
    grouped = forms.join(groups.withColumnRenamed("nodo", "forma"), "forma", "left").select("nombre", F.coalesce("grupo", "forma").alias("clave"))
    sizes = grouped.groupBy("clave").agg(F.min("nombre").alias("grupo"), F.count("*").alias("variantes"))
    return grouped.join(sizes, "clave").select("nombre", "grupo", "variantes")
