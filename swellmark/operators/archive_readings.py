"""Extract readings from wide observation files, where each value column is followed by its flag columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.functions.fields import TIME_FIELDS, quantity_of
from swellmark.functions.paths import OBSERVATION, is_synthetic
from swellmark.functions.times import DAY, floor_to_interval, utc_time
from swellmark.functions.values import cell_or_null, is_whole, parse_number
from swellmark.operators.observations import ObservationFiles
from swellmark.operators.readings import READING_KEYS

# Maps each flag column to the suffix that its source field appends to the measured quantity's name.
FLAG_SUFFIXES = {"qc": "_qc", "detail_qc": "_detail_qc", "release_flag": "_release"}


def merge_readings(files: ObservationFiles) -> DataFrame:
    """Unpivot non-synthetic observation files into readings, deduplicated by station, field and timestamp.

    Of the ``n_candidates`` records with a value or a flag, the first by path, line and position is kept
    in full. Fill codes are preserved. Lines are repartitioned by day and station before being exploded,
    which avoids shuffling individual readings and lets a high-volume station use up to one task per day.
    Range partitioning keeps adjacent days together, so each task writes few files to a table partitioned by month.
    """
    path = OBSERVATION.parse()
    layouts = (
        files.headers.filter(path.station.isNotNull() & ~is_synthetic(path.stem))
        .withColumn("quantities", F.transform("field_names", quantity_of))
        .select(
            "file_path",
            path.station.alias("station"),
            _measured_fields().alias("measured"),
        )
    )
    raw_cells = {
        name: F.element_at("cells", F.col("field")[name])
        for name in ("pos", *FLAG_SUFFIXES)
    }
    parsed_columns = {
        "raw_value": parse_number(raw_cells["pos"]),
        "qc": _parse_flag_code(raw_cells["qc"]),
        "detail_qc": cell_or_null(raw_cells["detail_qc"]),
        "release_flag": _parse_flag_code(raw_cells["release_flag"]),
    }
    first_candidate = F.min(
        F.struct("file_path", "line_no", "field.pos", *parsed_columns)
    )
    return (
        files.rows(layouts)
        .withColumn("day", floor_to_interval(F.col("ts"), DAY))
        .repartitionByRange(files.n_tasks, "day", "station")
        .withColumn("field", F.explode("measured"))
        .withColumns({"field_name": F.col("field.name"), **parsed_columns})
        .dropna("all", subset=list(parsed_columns))
        .groupBy(*READING_KEYS, "day")
        .agg(first_candidate.alias("winner"), F.count("*").alias("n_candidates"))
        .select(
            *READING_KEYS,
            *(f"winner.{name}" for name in (*parsed_columns, "file_path")),
            "n_candidates",
        )
    )


def with_delivery_columns(readings: DataFrame) -> DataFrame:
    """Add the ``reading_id`` and ``received_at`` columns required by the ``readings`` table.

    IDs are negative so that any live delivery is treated as a correction.
    """
    reading_id = -1 - F.shiftrightunsigned(F.xxhash64(*READING_KEYS), 1)
    return readings.withColumns(
        {"reading_id": reading_id, "received_at": utc_time(F.col("ts"))}
    )


def _measured_fields() -> Column:
    """Return a header's measured fields with the positions of their value and flag columns.

    A flag column belongs to a field only if it appears before the next sensor for the same quantity.
    """

    def build_field_struct(name: Column, index: Column) -> Column:
        quantity = F.get("quantities", index)
        later_quantities = F.slice("quantities", index + 2, F.size("quantities"))
        next_sensor_offset = F.array_position(
            F.array_append(later_quantities, quantity), quantity
        )

        def find_flag_position(suffix: str) -> Column:
            offset = F.array_position(
                later_quantities, F.concat(quantity, F.lit(suffix))
            )
            return F.when(
                offset.between(1, next_sensor_offset), index + 1 + offset
            ).cast("int")

        flag_positions = [
            find_flag_position(suffix).alias(flag)
            for flag, suffix in FLAG_SUFFIXES.items()
        ]
        is_measured = (
            ~name.isin(*TIME_FIELDS)
            & ~quantity.endswith("_qc")
            & ~quantity.endswith("_release")
        )
        return F.when(
            is_measured,
            F.struct(name.alias("name"), (index + 1).alias("pos"), *flag_positions),
        )

    return F.array_compact(F.transform("field_names", build_field_struct))


def _parse_flag_code(cell: Column) -> Column:
    number = parse_number(cell)
    return F.when(is_whole(number), number.try_cast("int"))
