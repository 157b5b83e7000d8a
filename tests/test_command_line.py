"""Tests for the command-line workflow that generates synthetic monthly data from a directory of station files."""

import sys

import numpy as np
import pytest
from swellmark.sources.netcdf import open_netcdf
from swellmark.sources.tables import read_table


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_missing_netcdf4_raises_descriptive_import_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "netCDF4", None)
    with pytest.raises(ImportError, match="netCDF4 package"):
        open_netcdf(b"")
