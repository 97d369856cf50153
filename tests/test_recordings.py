"""Archive audit and recording time lines on small made-up archives, and on the given one."""

import math
import struct

import pytest

from tests.conftest import normalize
from wardflow.operators import recordings
from wardflow.operators.cohort import first_admissions_min_stay
from wardflow.plans import waveform_jobs

FOLDER = "/archive/p000123"


def _archive(spark, files):
    rows = [(f"{FOLDER}/{name}", len(content), bytearray(content)) for name, content in files.items()]
    return spark.createDataFrame(rows, "path string, length long, content binary").repartition(3)


def _words(*values):
    return struct.pack(f"<{len(values)}h", *values)


def test_each_state_of_a_file(spark):
    files = {
        "no_rate.hea": b"no_rate 1\nused.dat 16\n",
        "few_lines.hea": b"few_lines 2 10 1\nused.dat 16\n",
        "few_segments.hea": b"few_segments/2 1 10 1\nfine 1\n",
        "other_format.hea": b"other_format 1 10 1\nother.dat 311\n",
        "lost.hea": b"lost 3 10 1\nz.dat 16\na.dat 16\nz.dat 16\n",
        "lost_segment.hea": b"lost_segment/3 1 10 5\ngone 2\n~ 1\nfine 2\n",
        "short.hea": b"short 2 10 3\nshort.dat 212\nshort.dat 212\n",
        "long_enough.hea": b"long_enough 2 10 2\nshort.dat 212\nshort.dat 212\n",
        "sum_differs.hea": b"sum_differs/2 1 10 6\nfine 2\n~ 3\n",
        "whole.hea": b"whole/2 1 10 5\nfine 2\n~ 3\n",
        "fine.hea": b"fine 2 10 2\r\nused.dat 16\r\n~ 0\r\n",
        "empty.hea": b"",
        "short.dat": bytes(8),  # 5 samples of 12 bits, so 2 of each signal
        "used.dat": bytes(4),
        "other.dat": bytes(4),  # named only by a header that cannot be read
        "notes.txt": b"",
    }
    rows = {r.path.rsplit("/")[-1]: (r.status, r.missing_files) for r in recordings.audit_archive(_archive(spark, files)).collect()}
    assert rows == {
        "no_rate.hea": ("unreadable", []), "few_lines.hea": ("unreadable", []), "few_segments.hea": ("unreadable", []),
        "other_format.hea": ("unreadable", []), "empty.hea": ("unreadable", []),
        "lost.hea": ("missing_file", ["a.dat", "z.dat"]), "lost_segment.hea": ("missing_file", ["gone.hea"]),
        "short.hea": ("short", []), "long_enough.hea": ("ok", []), "sum_differs.hea": ("short", []),
        "whole.hea": ("ok", []), "fine.hea": ("ok", []),
        "short.dat": ("ok", []), "used.dat": ("ok", []), "other.dat": ("unused", []), "notes.txt": ("unused", []),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["wave_files", "stay_wave_files"])
def test_audit_has_one_row_per_file(spark, data_root, scale, table):
    files = spark.read.parquet(f"{data_root}/{scale}/{table}.parquet")
    rows = recordings.audit_archive(files).collect()
    assert sorted(r.path for r in rows) == sorted(r.path for r in files.select("path").collect())
    assert all((r.status == "missing_file") == bool(r.missing_files) for r in rows)


def test_timeline_of_a_made_up_recording(spark):
    # 2 samples a second: seg_1 has 3 samples, then a gap of 2, seg_2 with 2, and a segment without files.
    files = {
        "rec.hea": b"rec/4 2 2 9\nseg_1 3\n~ 2\nseg_2 2\nnowhere 2\n",
        "seg_1.hea": b"seg_1 3 2 3\ns.dat 16 1 16 0 0 0 0 HR\ns.dat 16 1\ns.dat 16 1 16 0 0 0 0 HR\n",
        "s.dat": _words(1, 10, 3, 5, -32768, 7, -32768, 30, -32768),
        "seg_2.hea": b"seg_2 1 2 2\nt.dat 16 1 16 0 0 0 0 HR\n",
        "t.dat": _words(100, 200),
        "still.hea": b"still/1 1 2 4\n~ 4\n",
    }
    rows = recordings.recording_timeline(_archive(spark, files)).collect()
    assert {r.path for r in rows} == {f"{FOLDER}/rec.hea"}
    assert sorted(tuple(r)[1:] for r in rows if r.channel == "HR") == [
        ("HR", 0, 4, 4.0, 1.0, 7.0), ("HR", 1, 0, None, None, None), ("HR", 2, 1, 100.0, 100.0, 100.0),
        ("HR", 3, 1, 200.0, 200.0, 200.0), ("HR", 4, 0, None, None, None),
    ]
    assert sorted(tuple(r)[1:4] for r in rows if r.channel == "signal 1") == [
        ("signal 1", 0, 1), ("signal 1", 1, 1), ("signal 1", 2, 0), ("signal 1", 3, 0), ("signal 1", 4, 0),
    ]


def test_recording_without_a_readable_length_keeps_its_row(spark, tmp_path):
    head = b"p000123-2100-01-01-10-00/1 1\n~ 5\n"
    _archive(spark, {"p000123-2100-01-01-10-00.hea": head}).write.parquet(str(tmp_path / "wave_files.parquet"))
    stays = "subject_id long, icustay_id long, hadm_id long, intime string, outtime string"
    spark.createDataFrame([(123, 1, 1, "2100-01-01 00:00:00", None)], stays).write.parquet(str(tmp_path / "icustays.parquet"))
    row = waveform_jobs.recording_stays(spark, str(tmp_path)).first()
    assert normalize(row)[1:] == (123, None, None, None, None)
