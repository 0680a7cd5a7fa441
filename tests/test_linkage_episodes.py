"""Patient linkage and care episodes against brute-force versions on built
rows. Names and record numbers are made up for the test."""

import datetime as dt

from builders import TS, event, frame, seed
from carepath.operators.episodes import care_episodes
from carepath.operators.linkage import patient_linkage
from carepath.operators.staging import stage_events
from carepath.plans.encounters import medical_encounters


def brute_linkage(rows):
    parent = {r["patient_id"]: r["patient_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen = {}
    for r in rows:
        keys = []
        if r.get("mrn") is not None:
            keys.append(("m", r["mrn"]))
        if r.get("date_of_birth") and r.get("first_name") is not None and r.get("last_name") is not None:
            keys.append(("n", r["date_of_birth"], r["first_name"].strip().lower(), r["last_name"].strip().lower()))
        for k in keys:
            if k in seen:
                a, b = find(seen[k]), find(r["patient_id"])
                parent[max(a, b)] = min(a, b)
            else:
                seen[k] = r["patient_id"]
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_linkage_is_transitive_and_ignores_case_and_spaces(spark):
    d = dt.date(1970, 5, 1)
    rows = [dict(patient_id=9, mrn="MR000000001", first_name="Ana", last_name="Ruiz", date_of_birth=d),
            dict(patient_id=4, mrn="MR000000001", first_name="X", last_name="Y", date_of_birth=None),
            dict(patient_id=7, mrn=None, first_name="  ANA ", last_name="ruiz  ", date_of_birth=d),
            dict(patient_id=2, mrn="MR000000002", first_name="ana", last_name="Ruiz", date_of_birth=d),
            dict(patient_id=3, mrn="MR000000002", first_name=None, last_name="Q", date_of_birth=d),
            dict(patient_id=5, mrn=None, first_name=None, last_name=None, date_of_birth=None),
            dict(patient_id=6, mrn=None, first_name="Ana", last_name="Ruiz", date_of_birth=dt.date(1971, 5, 1))]
    for r in rows:
        r["created_at"] = TS
    got = {r.patient_id: (r.person_id, r.records_in_person)
           for r in patient_linkage(frame(spark, "patients", rows)).collect()}
    assert got == brute_linkage(rows)
    assert got[9] == (2, 5) and got[5] == (5, 1) and got[6] == (6, 1)


def test_long_chain_links_end_to_end(spark):
    rows = []
    for i in range(1, 13):
        rows.append(dict(patient_id=i, mrn=f"MR{(i + 1) // 2:09d}" if i % 2 else f"MR{i // 2:09d}",
                         first_name=f"n{i // 2}", last_name="z", date_of_birth=dt.date(1990, 1, 1),
                         created_at=TS))
    got = {r.patient_id: r.person_id for r in patient_linkage(frame(spark, "patients", rows)).collect()}
    assert got == {p: v[0] for p, v in brute_linkage(rows).items()}


def brute_episodes(rows, gap=30):
    out, by = {}, {}
    for r in rows:
        by.setdefault(r.patient_id, []).append(r)
    for p, rs in by.items():
        rs.sort(key=lambda r: (r.admit_date, r.event_id))
        eps = []
        for r in rs:
            if eps:
                cur = eps[-1]
                dis = [x.discharge_date for x in cur if x.discharge_date is not None]
                if any(x.discharge_date is None for x in cur) or (dis and (r.admit_date - max(dis)).days <= gap):
                    cur.append(r)
                    continue
            eps.append([r])
        for i, e in enumerate(eps, 1):
            for x in e:
                out[x.event_id] = (p, i, e[0].admit_date, len(e))
    return out


def test_episodes_match_brute_force(spark):
    evs = [event(1, 1, 101, "2024-01-01", "2024-01-05"), event(2, 1, 101, "2024-02-04", "2024-02-06"),
           event(3, 1, 101, "2024-03-08", "2024-03-09"), event(4, 1, 101, "2024-06-01", None),
           event(5, 1, 101, "2024-12-01", "2024-12-02"), event(6, 2, 101, "2024-01-10", "2024-01-02"),
           event(7, 2, 101, "2024-02-05", "2024-02-06"), event(8, 2, 101, "2024-01-10", "2024-01-11"),
           event(9, 3, 101, "2024-05-01", "2024-05-03")]
    t = seed(spark, events=evs)
    fact = medical_encounters(stage_events(t["medical_events"]), t["physicians"], t["patients"],
                              t["admission_types"], t["discharge_types"])
    got = {r.event_id: (r.patient_id, r.episode_no, r.episode_start, r.stays_in_episode)
           for r in care_episodes(fact).collect()}
    assert got == brute_episodes(fact.collect())
    assert got[2][1] == 1 and got[3][1] == 2 and got[5][1] == 3
