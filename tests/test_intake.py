"""Intake conformance and merge on forms built here, against a plain-Python replay of the rules."""

from __future__ import annotations

import datetime as dt
from paysight.sources import schemas
from paysight.sources.intake import FORM_FIELDS, conform_user_intake, merge_user_intake

# Made-up sign-up and profile forms for the test, with odd values on purpose.
FORMS = [
    (1, dt.datetime(2024, 1, 1, 9), None, "Ana", "ana@x.test", None, "Kenya", "2024-01-01", "Verified", "Basic",
     "1990-02-03", "yes"),
    (2, dt.datetime(2024, 1, 1, 9, 1), None, "Ana", "ana@x.test", None, "Kenya", "2024-01-01", "Verified", "Basic",
     "1990-02-03", "yes"),                                   # resubmission of form 1
    (3, dt.datetime(2024, 1, 2), 7, None, "new@x.test", None, None, None, None, "Premium", None, " TRUE "),
    (4, dt.datetime(2024, 1, 3), 7, None, None, "+1", None, None, None, "Business", None, None),
    (5, dt.datetime(2024, 1, 3), 999, "Ghost", None, None, None, None, None, None, None, None),  # unknown user
    (6, dt.datetime(2024, 1, 4), None, "Bad", None, None, None, "2024-02-30", None, None, None, None),  # bad date
    (7, dt.datetime(2024, 1, 5), None, "x" * 101, None, None, None, None, None, None, None, "maybe"),
    (8, dt.datetime(2024, 1, 6), None, "Bo", None, None, "GH", "15/03/2024", None, None, None, None),
    (9, dt.datetime(2024, 1, 7), None, "Cy", None, None, "GH", None, None, None, None, "0"),
]
USERS = [(7, "old", "old@x.test", "+0", "Ghana", dt.date(2023, 1, 1), "Pending", "Basic", None, True),
         (3, "three", None, None, None, None, None, None, None, None)]


def test_conform_marks_invalid_columns(spark):
    conformed = {r.intake_id: r for r in conform_user_intake(
        spark.createDataFrame(FORMS, schemas.USER_INTAKE)).collect()}
    assert conformed[1].invalid_columns == [] and conformed[1].is_active is True
    assert conformed[3].is_active is True
    assert conformed[6].invalid_columns == ["registration_date"] and conformed[6].registration_date is None
    assert conformed[7].invalid_columns == ["is_active", "username"]
    assert conformed[8].invalid_columns == ["registration_date"]
    assert conformed[9].is_active is False


def test_merge_matches_a_plain_replay(spark):
    users = spark.createDataFrame(USERS, schemas.USERS)
    conformed = conform_user_intake(spark.createDataFrame(FORMS, schemas.USER_INTAKE))
    merged, applied = merge_user_intake(users, conformed)
    got = {r.user_id: tuple(getattr(r, c) for c in FORM_FIELDS) for r in merged.collect()}

    valid = sorted((r for r in conformed.collect() if not r.invalid_columns), key=lambda r: (r.received_at, r.intake_id))
    want = {u[0]: tuple(u[1:]) for u in USERS}
    seen, next_id = set(), max(want) + 1
    for r in valid:
        fields = tuple(getattr(r, c) for c in FORM_FIELDS)
        if r.user_id is None:
            if fields in seen:
                continue
            seen.add(fields)
            want[next_id] = fields
            next_id += 1
        elif r.user_id in want:
            want[r.user_id] = tuple(n if n is not None else o for n, o in zip(fields, want[r.user_id]))
    assert got == want

    again, _ = merge_user_intake(merged, conformed, applied)
    assert {r.user_id: tuple(getattr(r, c) for c in FORM_FIELDS) for r in again.collect()} == want


def replayed_history(users, conformed):
    """Versions as {(user_id, version): (valid_from, intake_id, fields)}, form by form."""
    versions = {(u[0], 1): (None, None, tuple(u[1:])) for u in users}
    last, known, seen = {u[0]: 1 for u in users}, {u[0] for u in users}, set()
    top = max(last)
    for r in sorted((r for r in conformed if not r.invalid_columns), key=lambda r: (r.received_at, r.intake_id)):
        fields = tuple(getattr(r, c) for c in FORM_FIELDS)
        if r.user_id is None and fields not in seen:
            seen.add(fields)
            top += 1
            versions[top, 1] = (r.received_at, r.intake_id, fields)
        elif r.user_id in known:
            old = versions[r.user_id, last[r.user_id]][2]
            new = tuple(n if n is not None else o for n, o in zip(fields, old))
            if new != old:
                last[r.user_id] += 1
                versions[r.user_id, last[r.user_id]] = (r.received_at, r.intake_id, new)
    return versions


def as_versions(history):
    rows = {(r.user_id, r.version): r for r in history.collect()}
    for (user, version), r in rows.items():
        following = rows.get((user, version + 1))
        assert r.valid_to == (following.valid_from if following else None)
    return {k: (r.valid_from, r.intake_id, tuple(getattr(r, c) for c in FORM_FIELDS)) for k, r in rows.items()}
