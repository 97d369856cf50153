"""Recordings matched to the ICU stay nearest in time."""

from datetime import datetime

from wardflow.operators.profile import nearest_stays
from wardflow.plans import waveform_jobs
from wardflow.sources.tables import read_table


def test_nearest_stay_of_each_recording(spark):
    stays = [
        (1, 12, 102, "2100-01-01 00:00:00", "2100-01-02 00:00:00"),
        (1, 11, 101, "2100-01-03 00:00:00", "2100-01-04 00:00:00"),
        (1, 11, 101, "2100-01-03 00:00:00", "2100-01-04 00:00:00"),
        (2, 21, 201, "2100-01-01 00:00:00", None),
    ]
    starts = {
        "within": (1, datetime(2100, 1, 1, 5)),
        "at the end": (1, datetime(2100, 1, 2)),
        "between": (1, datetime(2100, 1, 2, 12)),
        "after": (1, datetime(2100, 1, 4, 1, 30)),
        "no end": (2, datetime(2100, 1, 1, 6)),
        "no stay": (3, datetime(2100, 1, 1)),
        "no start": (1, None),
        "no patient": (None, datetime(2100, 1, 1)),
    }
    found = nearest_stays(
        spark.createDataFrame([(k, *v) for k, v in starts.items()], "path string, subject_id long, started timestamp_ntz"),
        spark.createDataFrame(stays, "subject_id long, icustay_id long, hadm_id long, intime string, outtime string"),
    ).collect()
    assert {r.path: (r.icustay_id, r.hadm_id, r.hours_apart) for r in found} == {
        "within": (12, 102, 0.0),
        "at the end": (12, 102, 0.0),
        "between": (11, 101, 12.0),
        "after": (11, 101, 1.5),
        "no end": (21, 201, 6.0),
        "no stay": (None, None, None),
        "no start": (None, None, None),
        "no patient": (None, None, None),
    }


def test_recordings_of_the_archive_match_a_search_of_all_stays(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = waveform_jobs.recording_stays(spark, folder).collect()
    recordings = waveform_jobs.waveform_header_scan(spark, folder).where("n_seg is not null")
    assert sorted(r.path for r in rows) == sorted(r.path for r in recordings.select("path").collect())
    stays = read_table(spark, folder, "icustays").collect()

    def hours(later, earlier):
        return (later - earlier).total_seconds() / 3600

    for r in rows:
        options = []
        for s in stays:
            if s.subject_id == r.subject_id:
                start = datetime.fromisoformat(s.intime)
                end = datetime.fromisoformat(s.outtime) if s.outtime else start
                options.append((max(0.0, hours(start, r.started), hours(r.started, end)), s.icustay_id, s.hadm_id))
        assert (r.hours_apart, r.icustay_id, r.hadm_id) == min(options, default=(None, None, None))
