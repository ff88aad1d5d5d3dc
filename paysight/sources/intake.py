"""Typing raw sign-up and profile forms, and merging them into the user table.

Forms arrive as text. Each field is cast to its declared type; a field that
is too long or does not parse is listed in ``invalid_columns`` and typed as
NULL, and a form with any such field is invalid. Valid forms are then applied
to the user table in order of receipt: updates change the named user's
non-NULL fields, new sign-ups get new, increasing user ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions.ranking import SortKey, with_row_number
from paysight.operators.running import with_running
from paysight.sources.schemas import VARCHAR_LIMITS

TEXT_FIELDS = ("username", "email", "phone_number", "country", "kyc_status", "account_tier")
DATE_FIELDS = ("registration_date", "date_of_birth")
FORM_FIELDS = ("username", "email", "phone_number", "country", "registration_date", "kyc_status",
               "account_tier", "date_of_birth", "is_active")
USER_COLUMNS = ("user_id",) + FORM_FIELDS
VERSION_COLUMNS = ("user_id", "version", "valid_from", "valid_to", "intake_id") + FORM_FIELDS
HANDLED_FORMS = "intake_id bigint, signup string"

# Accepted spellings of booleans, compared after trimming and lower-casing.
TRUE_WORDS = ("t", "true", "yes", "y", "on", "1")
FALSE_WORDS = ("f", "false", "no", "n", "off", "0")

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """A date written exactly as YYYY-MM-DD naming a real calendar day, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_flag(text: Column) -> Column:
    """Boolean from its accepted spellings (case-insensitive, trimmed), else NULL."""
    word = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def _checked(intake: DataFrame) -> tuple[dict[str, Column], Column]:
    """The typed form fields by name, and the sorted names of the fields that fail."""
    limits = VARCHAR_LIMITS["users"]
    typed, failures = {}, []
    for c in TEXT_FIELDS:
        bad = F.length(F.col(c)) > F.lit(limits[c])
        typed[c] = F.when(~bad | F.col(c).isNull(), F.col(c))
        failures.append(F.when(bad, F.lit(c)))
    for c in DATE_FIELDS:
        parsed = parse_iso_date(F.col(c))
        typed[c] = parsed
        failures.append(F.when(F.col(c).isNotNull() & parsed.isNull(), F.lit(c)))
    if "is_active" in intake.columns:
        parsed = parse_flag(F.col("is_active"))
        typed["is_active"] = parsed
        failures.append(F.when(F.col("is_active").isNotNull() & parsed.isNull(), F.lit("is_active")))
    else:
        typed["is_active"] = F.lit(True)
    return typed, F.array_sort(F.array_compact(F.array(*failures)))


def conform_user_intake(intake: DataFrame) -> DataFrame:
    """Typed form fields plus ``invalid_columns`` (sorted; empty when the form is valid).

    Strings are kept as given. NULL inputs never fail. When the batch has no
    ``is_active`` column at all, forms take the declared default, true.
    """
    typed, invalid = _checked(intake)
    return intake.select("intake_id", "received_at", F.col("user_id").cast("bigint").alias("user_id"),
                         *[typed[c].alias(c) for c in FORM_FIELDS], invalid.alias("invalid_columns"))


def invalid_forms(intake: DataFrame) -> DataFrame:
    """The forms that fail, as received, with ``invalid_columns``."""
    return intake.withColumn("invalid_columns", _checked(intake)[1]).filter(F.size("invalid_columns") > 0)


def form_digest() -> Column:
    """Equal for forms that agree in all nine fields."""
    return F.sha2(F.to_json(F.struct(*FORM_FIELDS)), 256)


def applicable_forms(users: DataFrame, conformed: DataFrame,
                     handled: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the valid forms not yet ``handled`` do: (updates, new users, forms handled now).

    * Updates name a ``user_id`` present in ``users``; those naming an unknown
      user are ignored.
    * Sign-ups (NULL ``user_id``) equal in all nine fields to an earlier
      sign-up, also one handled before, are resubmissions and ignored; the others become users
      ``m + 1, m + 2, ...`` in order of receipt, ``m`` being the largest
      existing id. Ids are numbered without a single-partition window.
    * ``handled(intake_id, signup)`` lists earlier forms, with the digest of each sign-up. Ignored
      forms count as handled: an update naming an unknown user must not change a
      sign-up that is given this id later.
    """
    valid = conformed.filter(F.size("invalid_columns") == 0).drop("invalid_columns").withColumn(
        "signup", F.when(F.col("user_id").isNull(), form_digest()))
    if handled is not None:
        valid = valid.join(handled.select("intake_id"), "intake_id", "left_anti")
    updates = valid.filter(F.col("user_id").isNotNull()).join(users.select("user_id"), "user_id", "left_semi")

    signups = valid.filter(F.col("user_id").isNull())
    if handled is not None:
        signups = signups.join(handled.filter("signup is not null").select("signup"), "signup", "left_anti")
    firsts = signups.groupBy(*FORM_FIELDS).agg(F.min(F.struct("received_at", "intake_id")).alias("_first"))
    firsts = firsts.select(*FORM_FIELDS, F.col("_first.received_at").alias("received_at"),
                           F.col("_first.intake_id").alias("intake_id"))
    top = users.select(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    numbered = with_row_number(firsts, [SortKey("received_at"), SortKey("intake_id")], "_n")
    new_users = numbered.select((F.col("_n") + top).cast("bigint").alias("user_id"), "received_at", "intake_id", *FORM_FIELDS)
    return updates.select("user_id", "received_at", "intake_id", *FORM_FIELDS), new_users, valid.select("intake_id", "signup")


def merge_user_intake(users: DataFrame, conformed: DataFrame,
                      handled: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply valid forms to ``users`` (see :func:`applicable_forms`); return (merged users, forms handled now).

    Updates set each non-NULL field; the latest form in order of (received_at,
    intake_id) wins per field. New sign-ups become new users.
    """
    updates, new_users, now = applicable_forms(users, conformed, handled)
    latest = updates.groupBy("user_id").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct("received_at", "intake_id", F.col(c).alias("v")))).alias(c)
        for c in FORM_FIELDS])
    current = users.select(*USER_COLUMNS)
    merged_existing = current.join(latest, current["user_id"] == latest["user_id"], "left").select(
        current["user_id"],
        *[F.coalesce(latest[c]["v"], current[c]).alias(c) for c in FORM_FIELDS])
    return merged_existing.unionByName(new_users.select(*USER_COLUMNS)), now


def first_versions(users: DataFrame) -> DataFrame:
    """The rows of ``users`` as the first versions of their profiles, valid since before any form."""
    return users.select("user_id", F.lit(1).alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                        F.lit(None).cast("bigint").alias("intake_id"), *FORM_FIELDS)


def next_versions(current: DataFrame, conformed: DataFrame,
                  handled: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Carry profiles forward through the valid forms; return (versions, forms handled now).

    ``current`` has one version per user (as :func:`first_versions` gives them),
    which the result repeats with its ``valid_to``. Every update that changes a field starts a
    version with the whole profile after it, valid until the next one; a new
    sign-up is its user's first. Updates are applied in order of (received_at,
    intake_id), a user with very many of them in many tasks.
    """
    updates, new_users, now = applicable_forms(current.select("user_id"), conformed, handled)
    known = with_running(updates, "user_id", "received_at", ["intake_id"], latest={f"_{c}": F.col(c) for c in FORM_FIELDS})
    base = current.select("user_id", F.col("version").alias("_version"), *(F.col(c).alias(f"_base_{c}") for c in FORM_FIELDS))
    joined = known.join(base, "user_id")
    before = {c: F.coalesce(f"_{c}", f"_base_{c}") for c in FORM_FIELDS}
    changes = reduce(Column.__or__, (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(before[c]) for c in FORM_FIELDS))
    changed = joined.filter(changes).select("user_id", "received_at", "intake_id", "_version",
                                            *(F.coalesce(c, before[c]).alias(c) for c in FORM_FIELDS))
    numbered = with_running(changed, "user_id", "received_at", ["intake_id"], totals={"_n": F.lit(1)})
    versions = (current.select("user_id", "version", "valid_from", "intake_id", *FORM_FIELDS)
                .unionByName(numbered.select("user_id", (F.col("_version") + F.col("_n")).cast("int").alias("version"),
                                             F.col("received_at").alias("valid_from"), "intake_id", *FORM_FIELDS))
                .unionByName(new_users.select("user_id", F.lit(1).alias("version"), F.col("received_at").alias("valid_from"),
                                              "intake_id", *FORM_FIELDS)))
    ends = versions.select("user_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(ends, ["user_id", "version"], "left").select(*VERSION_COLUMNS), now
