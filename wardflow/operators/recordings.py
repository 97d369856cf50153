"""Whole recordings of a waveform archive: the state of their files, and one time line over their segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import checkpointed
from wardflow.sources import waveforms

# Stands for a file that a header leaves out on purpose.
NO_FILE = "~"


def _bits(fmt: Column) -> Column:
    """Bits a sample of a storage format takes; null if samples in it can't be read."""
    cases = F.lit(None).cast("int")
    for code, bits in waveforms.FORMAT_BITS.items():
        cases = F.when(fmt == code, bits).otherwise(cases)
    return cases


def _unreadable() -> Column:
    signals, segments = F.col("signals"), F.col("segments")
    unknown = F.exists(signals, lambda s: (s["file_name"] != NO_FILE) & _bits(s["fmt"]).isNull())
    lines_missing = F.when(F.col("n_seg").isNull(), F.size(signals) < F.col("n_sig")).otherwise(F.size(segments) < F.col("n_seg"))
    return ~F.col("readable") | lines_missing | unknown


def _named_files() -> Column:
    """The files that a header names: ``name``, and the ``bits`` that one sample of each of its signals takes there."""
    signals, segments = F.col("signals"), F.col("segments")

    def data_file(name: Column) -> Column:
        own = F.filter(signals, lambda s: s["file_name"] == name)
        bits = F.aggregate(own, F.lit(0), lambda total, s: total + _bits(s["fmt"]))
        return F.struct(name.alias("name"), bits.alias("bits"))

    data = F.transform(F.array_distinct(F.transform(signals, lambda s: s["file_name"])), data_file)
    heads = F.transform(
        F.array_distinct(F.transform(F.filter(segments, lambda s: s["name"] != NO_FILE), lambda s: s["name"])),
        lambda name: F.struct(F.concat(name, F.lit(".hea")).alias("name"), F.lit(None).cast("int").alias("bits")),
    )
    return F.filter(F.concat(data, heads), lambda f: f["name"] != NO_FILE)


def audit_archive(files: DataFrame) -> DataFrame:
    """The state of every file of an archive (``path``, ``length``, ``content``).

    ``status`` of a header is the first that applies of ``unreadable`` (its first
    line lacks a number, lines are missing, or samples have an unknown format),
    ``missing_file`` (``missing_files`` lists what it names in vain), ``short``
    (a data file has fewer samples than announced, or segments don't add up) and
    ``ok``.  Another file is ``unused`` if no readable header names it, else ``ok``.

    Each reference from a header to a file is one row.  One full join with the
    list of files shows both the references without a file and the files
    without a reference; contents are read once, for the headers alone.
    """
    heads = waveforms.parse_headers(files).withColumn("unreadable", F.coalesce(_unreadable(), F.lit(True)))
    added = F.aggregate("segments", F.lit(0).cast("long"), lambda total, s: total + F.coalesce(s["length"], F.lit(0)))
    named = F.when(~F.col("unreadable"), _named_files())
    references = heads.select(
        F.col("path").alias("header"), "unreadable", "sig_len",
        F.coalesce(F.col("n_seg").isNotNull() & (added != F.col("sig_len")), F.lit(False)).alias("short"),
        F.explode_outer(named).alias("named"),
    ).withColumn("file", waveforms.beside(F.col("header"), F.col("named.name")))
    joined = references.join(files.select("path", "length"), F.col("file") == F.col("path"), "full")

    absent = F.col("file").isNotNull() & F.col("path").isNull()
    too_short = F.floor(F.col("length") * 8 / F.col("named.bits")) < F.col("sig_len")
    about_header = F.struct(
        F.col("header").alias("path"), "unreadable", F.when(absent, F.col("named.name")).alias("missing"),
        (F.col("short") | F.coalesce(too_short, F.lit(False))).alias("short"), F.lit(False).alias("used"),
    )
    about_file = F.struct(
        "path", F.lit(False).alias("unreadable"), F.lit(None).cast("string").alias("missing"), F.lit(False).alias("short"),
        F.col("header").isNotNull().alias("used"),
    )
    facts = joined.select(F.inline(F.array(about_header, about_file))).where("path is not null")
    state = facts.groupBy("path").agg(
        F.max("unreadable").alias("unreadable"), F.array_sort(F.collect_set("missing")).alias("missing_files"),
        F.max("short").alias("short"), F.max("used").alias("used"),
    )
    status = (
        F.when(~F.col("path").endswith(".hea"), F.when(F.col("used"), "ok").otherwise("unused"))
        .when(F.col("unreadable"), "unreadable")
        .when(F.size("missing_files") > 0, "missing_file")
        .when(F.col("short"), "short")
        .otherwise("ok")
    )
    return state.select("path", status.alias("status"), "missing_files")


def _segments(heads: DataFrame) -> DataFrame:
    """The segments of multi-segment recordings, with the sample number at which each starts and the seconds of the whole."""
    order = Window.partitionBy("path").orderBy("place")
    whole = Window.partitionBy("path")
    return heads.where("n_seg is not null and fs > 0").select("path", "fs", F.posexplode("segments").alias("place", "segment")).select(
        "path", "fs", waveforms.beside(F.col("path"), F.col("segment.name")).alias("record"),
        F.coalesce(F.sum("segment.length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.ceil(F.sum("segment.length").over(whole) / F.col("fs")).alias("seconds"),
    )


def _signal_name() -> Column:
    """The name of a signal, or else its place."""
    return F.coalesce("channel", F.concat(F.lit("signal "), "channel_index"))


def _placed_samples(files: DataFrame, heads: DataFrame, segments: DataFrame) -> DataFrame:
    """Every sample of the ``segments``, with ``elapsed``, the seconds since its recording began.

    The few segment rows come to the decoded samples, which stay where they are.
    """
    header_bytes, _ = waveforms.header_sizes(files)
    samples = waveforms.decode_signals(files, heads=heads).withColumnRenamed("path", "record").drop("record_name", "units")
    return samples.join(waveforms.small_side(segments, header_bytes), "record").select(
        *[c for c in segments.columns if c not in ("record", "start", "fs")], _signal_name().alias("channel"),
        ((F.col("start") + F.col("t")) / F.col("fs")).alias("elapsed"), "value",
    )


def recording_timeline(files: DataFrame) -> DataFrame:
    """Every multi-segment recording as one series per signal and second, gaps included.

    Segments follow one another in the order of the recording's header, each
    after all samples that the ones before it announce.  Signals with the same
    name belong together; one without a name is called by its place (``signal 0``).
    ``samples`` counts the values of a second, and ``mean``, ``min`` and ``max``
    are theirs.  Seconds of a gap, or of a segment that the archive lacks, have none.

    Samples are reduced to seconds before they are shuffled; a second may hold
    the end of one segment and the start of the next.
    """
    heads = checkpointed(waveforms.header_catalog(files))
    segments = _segments(heads)
    signals = waveforms.single_segment_records(heads).select(
        F.col("record_path").alias("record"), F.posexplode("signals.name").alias("channel_index", "channel")
    )
    found = segments.join(signals, "record").select("path", "seconds", _signal_name().alias("channel")).distinct()
    empty = found.where("seconds > 0").select(
        "path", "channel", F.explode(F.sequence(F.lit(0).cast("long"), F.col("seconds") - 1)).alias("second"),
        F.lit(None).cast("double").alias("value"),
    )
    placed = _placed_samples(files, heads, segments).withColumn("second", F.floor("elapsed")).where("second < seconds")
    return placed.select(*empty.columns).unionByName(empty).groupBy("path", "channel", "second").agg(
        F.count("value").alias("samples"), F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )


def admission_minutes(files: DataFrame, recordings: DataFrame, cohort: DataFrame, minutes: int = 24 * 60) -> DataFrame:
    """Recorded signals of each admission's first day, as one series per signal and minute since admission.

    ``recordings`` has ``path``, ``started`` and ``hadm_id``; those of other
    admissions than ``cohort``'s are not decoded.  An admission has the signals
    with at least one value in these ``minutes``, and a row for each of their
    minutes: ``samples`` counts the values of all its recordings, and ``value`` is
    their mean (null if there are none).  ``died`` is 1 with a death time, else 0.
    """
    admissions = cohort.select("hadm_id", "admittime", F.col("deathtime").isNotNull().cast("int").alias("died"))
    since = (F.col("started") - F.col("admittime")).cast("decimal(38,6)").cast("double")
    own = recordings.join(admissions, "hadm_id").select("path", "hadm_id", "died", since.alias("since"))
    heads = checkpointed(waveforms.header_catalog(files))
    segments = checkpointed(_segments(heads).join(own, "path").drop("path", "seconds"))
    needed = heads.withColumn("record", waveforms.record_path(F.col("path"))).join(segments.select("record").distinct(), "record", "left_semi")
    minute = F.floor((F.col("since") + F.col("elapsed")) / 60).cast("int")
    values = _placed_samples(files, needed, segments).withColumn("minute", minute).where(
        F.col("value").isNotNull() & F.col("minute").between(0, minutes - 1)
    )
    per_minute = values.groupBy("hadm_id", "died", "channel", "minute").agg(F.count("value").alias("samples"), F.avg("value").alias("value"))
    # No more entries than minutes.
    found = F.map_from_entries(F.collect_list(F.struct("minute", F.struct("samples", "value"))))
    series = per_minute.groupBy("hadm_id", "died", "channel").agg(found.alias("found"))
    rows = series.withColumn("minute", F.explode(F.sequence(F.lit(0), F.lit(minutes - 1)))).withColumn("at", F.try_element_at("found", "minute"))
    return rows.select(
        "hadm_id", "channel", "minute", F.coalesce("at.samples", F.lit(0)).cast("long").alias("samples"), F.col("at.value").alias("value"), "died"
    )
