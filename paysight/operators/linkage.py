"""Records that probably describe one person, found without comparing everyone with everyone.

Two records match when at least two of these agree: the date of birth, a contact
(e-mail or phone), and the name up to some typing errors. So a match always shares
a date of birth or a contact exactly, and candidates are looked for within these
groups only:

* records that share contact and date of birth link to the first of them;
* records that share a group and a name link to the first of them, and of each
  such name only that one goes on;
* two names of a group that differ by at most two insertions, deletions or
  replacements have a common remainder after deleting up to two characters from each. Names with
  a common remainder are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPING_ERRORS = 2


def plain_text(value: Column) -> Column:
    """Lower-cased and trimmed, each run of white space as one space; NULL when empty."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(value), r"(?U)\s+", " ")), F.lit(""))


def trimmed(value: Column) -> Column:
    """Lower-cased and trimmed; NULL when empty."""
    return F.nullif(F.regexp_replace(F.lower(value), r"(?U)^\s+|\s+$", ""), F.lit(""))


def digits(value: Column) -> Column:
    return F.nullif(F.regexp_replace(value, "[^0-9]", ""), F.lit(""))


def _shortened(text: Column) -> Column:
    """Every text that deleting one character gives."""
    return F.transform(F.sequence(F.lit(1), F.length(text)),
                       lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def remainders(name: str) -> Column:
    """The text in column ``name`` and all that deleting one or two of its characters gives."""
    once = _shortened(F.col(name))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, _shortened))))


def matching_records(people: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join the matching ones of ``people(id, username, email, phone_number, date_of_birth)``.

    The links connect exactly the records that chains of matches connect; not every match has a
    link of its own. NULL and empty values, and phones without digits, never agree.
    """
    rows = people.select("id", plain_text(F.col("username")).alias("name"), F.col("date_of_birth").cast("string").alias("born"),
                         F.concat(F.lit("e"), trimmed(F.col("email"))).alias("email"),
                         F.concat(F.lit("p"), digits(F.col("phone_number"))).alias("phone"))
    contacts = rows.select("id", "born", F.explode(F.array_compact(F.array("email", "phone"))).alias("shared"))
    links = _to_first(contacts.filter("born is not null"), "shared", "born")

    grouped = rows.filter("name is not null").select("id", "name", F.explode(F.array_compact(F.array(
        "email", "phone", F.concat(F.lit("d"), F.col("born"))))).alias("shared"))
    links = links.unionByName(_to_first(grouped, "shared", "name"))

    names = grouped.groupBy("shared", "name").agg(F.min("id").alias("id"))
    several = names.groupBy("shared").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("shared")
    parts = (names.join(several, "shared")
             .select("shared", "name", "id", F.explode(remainders("name")).alias("_rest"))
             .select("name", "id", F.xxhash64("shared", "_rest").alias("_key"), "shared"))
    one, two = (parts.select("_key", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "name", "shared"))) for side in "ab")
    # The remainders are about a hundred times the names, which size estimates don't see: without the
    # hint a side that looks small would be sent whole to every task.
    near = one.join(two.hint("merge"), "_key").filter(
        (F.col("shared_a") == F.col("shared_b")) & (F.col("name_a") < F.col("name_b"))
        & (F.levenshtein("name_a", "name_b", TYPING_ERRORS) >= 0))
    return links.unionByName(near.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))).distinct()


def _to_first(rows: DataFrame, *keys: str) -> DataFrame:
    """Links from every row to the smallest id with the same ``keys``."""
    first = rows.groupBy(*keys).agg(F.min("id").alias("a"), F.max("id").alias("_last")).filter("a < _last").drop("_last")
    return rows.join(first, list(keys)).filter("id <> a").select("a", F.col("id").alias("b"))
