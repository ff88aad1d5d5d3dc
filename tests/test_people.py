"""Records of one person against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
import re

from paysight.operators.linkage import matching_records
from paysight.plans import people
from paysight.plans.people import likely_same_person
from paysight.sources import schemas
from paysight.sources.intake import conform_user_intake
from paysight.sources.tables import read_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_groups(users, forms):
    """Groups found by comparing every record with every other."""
    rows = [(("user", u.user_id), u) for u in users] + [
        (("form", f.intake_id), f) for f in forms if f.user_id is None and not f.invalid_columns]
    rows = [(key, " ".join((r.username or "").lower().split()), (r.email or "").strip().lower(),
             re.sub("[^0-9]", "", r.phone_number or ""), r.date_of_birth) for key, r in rows]
    group = {r[0]: [r[0]] for r in rows}
    for k, (a, name, mail, phone, born) in enumerate(rows):
        for b, name_b, mail_b, phone_b, born_b in rows[:k]:
            contact, birth = bool(mail and mail == mail_b or phone and phone == phone_b), born is not None and born == born_b
            if (contact or birth) and group[a] is not group[b] and (
                    contact and birth or name and name_b and abs(len(name) - len(name_b)) < 3 and distance(name, name_b) <= 2):
                group[a].extend(group[b])
                for key in group[b]:
                    group[key] = group[a]
    first = lambda keys: min(keys, key=lambda key: (key[0] == "form", key[1]))
    return {key: (*first(keys), len(keys)) for key, keys in group.items() if len(keys) > 1}


def found_groups(frame):
    return {(r.record_type, r.record_id): (r.first_type, r.first_id, r.group_size) for r in frame.collect()}


def test_groups_of_made_up_people(spark):
    draw = random.Random(8)
    names = ["Ana Lima", "ana  lima ", "Anna Lima", "Ana Limas", "An", "Bo", "", None, " ", "José Peña", "Jose Pena", "A" * 60, "A" * 58 + "xy"]
    mails, phones = ["a@x.test", " A@x.test", "b@x.test", "", None, None, None], ["+1 2", "12", "-", None, None, None]
    born = ["1990-01-01", "1991-01-01", None] + [f"1980-01-{k:02}" for k in range(1, 20)]
    fields = lambda: (draw.choice(names), draw.choice(mails), draw.choice(phones), draw.choice(born))
    forms = [(k, dt.datetime(2024, 1, 1), None, n, m, p, None, None, None, None, b, None) for k in range(60) for n, m, p, b in [fields()]]
    intake = spark.createDataFrame(forms, schemas.USER_INTAKE)
    typed = conform_user_intake(intake)
    users = spark.createDataFrame([(k, *fields()) for k in range(100)], "user_id long, username string, email string, phone_number string, born string")
    users = users.selectExpr("user_id", "username", "email", "phone_number", "cast(born as date) as date_of_birth")
    wanted = plain_groups(users.collect(), typed.collect())
    assert found_groups(likely_same_person(users, intake)) == wanted and len({v for v in wanted.values()}) > 3


def test_groups_of_the_tables(spark, sf0001):
    users, forms = read_table(spark, sf0001, "users"), conform_user_intake(read_table(spark, sf0001, "user_intake"))
    assert found_groups(people.run_likely_same_person(spark, sf0001)) == plain_groups(users.collect(), forms.collect())


def test_shortened_names_are_not_sent_to_every_task(spark):
    # These people are made up for the test.
    rows = [(1, "ada miller", "ada@example.org", "1", dt.date(1990, 1, 1)), (2, "ada miler", "am@example.org", "2", dt.date(1990, 1, 1))]
    people = spark.createDataFrame(rows, "id bigint, username string, email string, phone_number string, date_of_birth date")
    links = matching_records(people)
    assert [tuple(r) for r in links.collect()] in ([(1, 2)], [(2, 1)])
    plan = links._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "levenshtein" in line]
    assert joins and all("SortMergeJoin" in line for line in joins), joins
