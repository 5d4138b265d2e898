"""Finds people by name and birthdate although both may hold an error."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every accented Latin letter (U+00C0 to U+024F) that is a plain letter and a mark, and its plain letter.
ACCENTED = [chr(c) for c in range(0xC0, 0x250) if unicodedata.normalize("NFD", chr(c))[0] < "\x80"]
PLAIN = [unicodedata.normalize("NFD", c)[0] for c in ACCENTED]
PERSON = ("given", "family", "birthdate")


def plain_name(name: Column) -> Column:
    """A name without outer spaces and accents, in upper case."""
    letters = F.regexp_replace(F.translate(name, "".join(ACCENTED), "".join(PLAIN)), r"\p{M}+", "")
    return F.upper(F.trim(letters))


def _near(name: Column) -> Column:
    """The name, and the name without each of its letters: two names one letter apart share one of these."""
    less = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))
    return F.array_distinct(F.concat(F.array(name), less))


def _keys(people: DataFrame) -> DataFrame:
    """One row per key by which a person can be found: the birthdate with day and month in
    either order, one of the names as it is, and the other with at most one letter left out."""
    born = F.col("birthdate")
    date = (F.year(born), F.least(F.month(born), F.day(born)), F.greatest(F.month(born), F.day(born)))
    of = lambda kept, other: F.transform(_near(F.col(other)), lambda n: F.xxhash64(*date, F.col(kept), n))
    return people.withColumn("_key", F.explode(F.array_union(of("given", "family"), of("family", "given"))))


def match_people(register: DataFrame, people: DataFrame) -> DataFrame:
    """Adds to each entry of `register` the person it most likely is: match_site and match_person_id.

    Both tables have given, family and birthdate; `people` also site and person_id.
    Names are compared by `plain_name`.  An entry may have its names exchanged, day
    and month of birth exchanged, and one name misspelt by a letter; the person with
    the fewest such errors is taken.  Both columns are NULL if there is none, if several
    different people fit equally well, or if a name or the birthdate is missing.  Of
    people with the same names and birthdate the first by site and id is taken.

    People and entries alike in all three values are compared once, and a key leaves
    room for one letter only, so no key gathers many people however common the name.
    """
    cleaned = {"given": plain_name(F.col("given")), "family": plain_name(F.col("family"))}
    whole = F.col("birthdate").isNotNull() & (F.col("given") != "") & (F.col("family") != "")
    known = (people.withColumns(cleaned).filter(whole).groupBy(*PERSON)
             .agg(F.min(F.struct("site", "person_id")).alias("_who")))
    wanted = register.select(*PERSON).withColumns(cleaned).filter(whole).distinct()
    found = _keys(known.select("_who", *[F.col(c).alias(c) for c in PERSON])).select(
        "_key", "_who", *[F.col(c).alias(f"_{c}") for c in PERSON])
    pairs = _keys(wanted).join(found, "_key")
    straight = F.levenshtein("given", "_given") + F.levenshtein("family", "_family")
    crossed = F.levenshtein("given", "_family") + F.levenshtein("family", "_given")
    errors = F.least(straight, crossed + 1) + (F.col("birthdate") != F.col("_birthdate")).cast("int")
    best = (pairs.filter(F.least(straight, crossed) <= 2).groupBy(*PERSON, errors.alias("_errors"))
            .agg(F.min("_who").alias("_first"), F.max("_who").alias("_last"))
            .groupBy(*PERSON).agg(F.min(F.struct("_errors", "_first", "_last")).alias("_best"))
            .filter("_best._first = _best._last")
            .select(*[F.col(c).alias(f"_{c}") for c in PERSON], F.col("_best._first").alias("_who")))
    same = ((plain_name(register["given"]) == best["_given"]) & (plain_name(register["family"]) == best["_family"])
            & (register["birthdate"] == best["_birthdate"]))
    return register.join(best, same, "left").select(
        *[register[c] for c in register.columns], F.col("_who.site").alias("match_site"), F.col("_who.person_id").alias("match_person_id"))
