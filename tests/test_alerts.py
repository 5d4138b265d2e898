"""Alerts are sent once, whatever the order, number and repetition of deliveries."""

import tempfile

from builders import D, frame, obs

from kintrace.streaming import alerts
from kintrace.streaming.obs_stream import obs_stream

CONTACTS = "site string, patient_id bigint, conviventePersonId bigint"
WORKERS = "site string, person_id bigint, allocatedToUserName string"


def test_each_alert_is_sent_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="kintrace-test-", dir="/tmp")
    test = lambda i, person, answer=703, **kw: obs(i, person, 23779, D(2024, 3, 1), answer, **kw)
    known = frame(spark, "obs", [test(1, 13), test(2, 12, 664), test(3, 11, voided=1)])
    # Person 11 is a contact of two patients (once by two links), 13 is known to be positive, 15 is nobody's contact.
    contacts = spark.createDataFrame([("s1", 1, 11), ("s1", 1, 11), ("s1", 2, 11), ("s1", 1, 12), ("s1", 1, 13), ("s1", 2, 14)], CONTACTS)
    workers = spark.createDataFrame([("s1", 1, "ana")], WORKERS)
    watched = alerts.watched_contacts(contacts, workers, known)

    def deliver(name, rows):
        frame(spark, "obs", rows).coalesce(1).write.parquet(f"{base}/in/{name}")
        stream = obs_stream(spark, f"{base}/in", recursive=True, max_files_per_trigger=1)
        alerts.start_positive_alerts(stream, watched, f"{base}/out", f"{base}/check").awaitTermination()
        return sorted(map(tuple, alerts.read_alerts(spark, f"{base}/out").collect()))

    assert deliver("a", [test(20, 12, 664), test(21, 12, voided=1), test(22, 12, site="s2")]) == []
    first = deliver("b", [test(10, 11), test(10, 11), test(11, 11), test(12, 13), test(13, 15)])
    assert first == [("s1", 1, 11, "ana"), ("s1", 2, 11, None)]
    assert deliver("c", [test(10, 11), test(10, 11, voided=1), test(14, 11)]) == first
    assert deliver("d", [test(15, 14)]) == [*first, ("s1", 2, 14, None)]
