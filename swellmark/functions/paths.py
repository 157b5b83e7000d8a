"""Parse and build archive paths: ``<base>/<yyyy>/<mm>`` folders of source, observation and profile files."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional prefixes before the station id in a file name, in the order they appear when combined.
SYNTHETIC_PREFIXES = ("simdata_", "sim_")
STATION_PREFIXES = (*SYNTHETIC_PREFIXES, "NDBC_")
# Identifies current profiler (ADCP) files, which contain almost no weather data.
CURRENT_PROFILER_MARKER = "_adcp_"
# Partition value for files that are not in a month folder.
UNDATED = "undated"


def extract_station(name: Column) -> Column:
    """Extract the station id from a stem or file name, or return null if no underscore follows the prefixes."""
    unprefixed = F.regexp_replace(
        name, "^" + "".join(f"(?:{prefix})?" for prefix in STATION_PREFIXES), ""
    )
    return F.when(unprefixed.contains("_"), F.substring_index(unprefixed, "_", 1))


def is_synthesis_input(name: Column) -> Column:
    """Return whether a file with this stem or name can be used as training data for synthesis."""
    return ~name.contains(CURRENT_PROFILER_MARKER) & extract_station(name).isNotNull()


def is_synthetic(name: Column) -> Column:
    """Return whether a file with this stem or name was generated by an earlier synthesis run."""
    return name.rlike(f"^(?:{'|'.join(SYNTHETIC_PREFIXES)})")


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def parent_path(path: Column, levels: int = 1) -> Column:
    """Strip the last ``levels`` segments from a path, leaving no trailing slash."""
    return F.left(
        path, F.length(path) - F.length(F.substring_index(path, "/", -levels)) - 1
    )


def format_month(month: Column) -> Column:
    """Zero-pad a month to two digits, as used in folder and file names."""
    return F.lpad(month.cast("string"), 2, "0")


def month_folder(base: Column, year: Column, month: Column) -> Column:
    """Build the path ``<base>/<year>/<mm>``."""
    return F.concat(
        base, F.lit("/"), year.cast("string"), F.lit("/"), format_month(month)
    )


def synthetic_name(
    prefix: Column, station: Column, year: Column, month: Column
) -> Column:
    """Build the file name ``<prefix>_<station>_<year><mm>.csv``."""
    return F.format_string("%s_%s_%s%s.csv", prefix, station, year, format_month(month))


def converted_path(source_path: Column) -> Column:
    """Map a source file path to its converted observation file in the sibling ``csv`` folder."""
    return F.regexp_replace(source_path, r"(?s)^(.*/)?([^/]*)\.nc\z", "$1csv/$2.csv")


@dataclass(frozen=True)
class PathTemplate:
    """Path template ``<month folder>/<lead><stem><suffix>`` for one kind of file."""

    kind: str
    lead: str
    suffix: str

    def parse(self, column: str = "file_path") -> "ArchivePath":
        """Parse a path column using this template."""
        return ArchivePath(self, F.col(column))


class ArchivePath:
    """Path components, parsed from the right. They are null if the path does not match the template."""

    def __init__(self, template: PathTemplate, path: Column) -> None:
        self._form, self._path = template, path
        self._tail = F.substring_index(path, "/", -3 - template.lead.count("/"))
        self._base_length = F.length(path) - F.length(self._tail) - 1
        name_pattern = f"{re.escape(template.lead)}[^/]+{re.escape(template.suffix)}"
        self.matches = self._tail.rlike(
            rf"^[0-9]{{4}}/(?:0[1-9]|1[0-2])/{name_pattern}\z"
        ) & (self._base_length > 0)

    @cached_property
    def base(self) -> Column:
        """The base path before the year folder."""
        return F.when(self.matches, F.left(self._path, self._base_length))

    @cached_property
    def year(self) -> Column:
        """The year folder as an integer."""
        return F.when(self.matches, self._tail.substr(1, 4).try_cast("int"))

    @cached_property
    def month(self) -> Column:
        """The month folder as an integer."""
        return F.when(self.matches, self._tail.substr(6, 2).try_cast("int"))

    @cached_property
    def year_month(self) -> Column:
        """The year and month as ``yyyy-mm``."""
        return F.when(
            self.matches,
            F.concat_ws("-", self._tail.substr(1, 4), self._tail.substr(6, 2)),
        )

    @cached_property
    def month_folder(self) -> Column:
        """The month folder path, ``<base>/<yyyy>/<mm>``."""
        return F.when(
            self.matches, F.left(self._path, self._base_length + len("/yyyy/mm"))
        )

    @cached_property
    def stem(self) -> Column:
        """The file name stem shared by a dataset's source, observation and profile files."""
        prefix_length = len(f"yyyy/mm/{self._form.lead}")
        stem_length = F.length(self._tail) - (prefix_length + len(self._form.suffix))
        return F.when(
            self.matches, F.substr(self._tail, F.lit(prefix_length + 1), stem_length)
        )

    @cached_property
    def station(self) -> Column:
        """The station id extracted from the stem."""
        return extract_station(self.stem)

    @cached_property
    def partition(self) -> Column:
        """The month partition value for this file's rows, falling back to ``UNDATED``; never null."""
        return F.coalesce(self.year_month, F.lit(UNDATED))

    def parts(self, *names: str) -> dict[str, Column]:
        """Return the named components as a mapping for ``withColumns``."""
        return {name: getattr(self, name) for name in names}

    def sibling(self, template: PathTemplate) -> Column:
        """Build a path from ``template`` with the same month folder and stem."""
        return F.concat(
            self.month_folder,
            F.lit(f"/{template.lead}"),
            self.stem,
            F.lit(template.suffix),
        )


def observation_path_template(csv_folder: str) -> PathTemplate:
    """Return the path template for observation files stored in ``csv_folder``."""
    return PathTemplate("observation", f"{csv_folder}/", ".csv")


SOURCE = PathTemplate("source", "", ".nc")
OBSERVATION = observation_path_template("csv")
PROFILE = PathTemplate("profile", "analysis/analysis_", ".csv")
