"""Small in-memory archives for tests."""

from __future__ import annotations

from datetime import datetime

from chamberflux.plans.archive import FluxArchive
from chamberflux.sources.tables import LogArchive

# The header catalogue and molar masses (g/mol of one N, C or O atom), as in
# the archive's catalogue tables.
GAS_HEADERS = [
    ("Ammonia / ppm (cal)", "NH3"),
    ("NH3 / ppm (cal)", "NH3"),
    ("NO2 (ppb)", "NO2"),
    ("Nitrogen Dioxide / ppm (cal)", "NO2"),
    ("NO2 / ppm (cal)", "NO2"),
    ("Nitrous Oxide / ppm (cal)", "N2O"),
    ("N2O / ppm (cal)", "N2O"),
    ("Ozone / ppm (cal)", "O3"),
    ("O3 / ppm (cal)", "O3"),
    ("HONO (ppb)", "HONO"),
    ("NO Conc", "NO"),
    ("NOY Conc", "NOY"),
    ("NOY-NO Conc", "NOY-NO"),
    ("Carbon Monoxide / ppm (cal)", "CO"),
    ("CO / ppm (cal)", "CO"),
    ("CO2 (ppm)", "CO2"),
    ("Carbon Dioxide / ppm (cal)", "CO2"),
    ("CO2 / ppm (cal)", "CO2"),
    ("Methane / ppm (cal)", "CH4"),
    ("CH4 / ppm (cal)", "CH4"),
    ("H2O (ppm)", "H2O"),
    ("SO2 (ppt)", "SO2"),
]
NITROGEN, CARBON, OXYGEN = 14.006747, 12.0111, 15.99943
GAS_MASSES = [
    ("NH3", NITROGEN),
    ("NO2", NITROGEN),
    ("N2O", NITROGEN),
    ("O3", OXYGEN),
    ("HONO", NITROGEN),
    ("NO", NITROGEN),
    ("NOY", NITROGEN),
    ("NOY-NO", NITROGEN),
    ("CO", CARBON),
    ("CO2", CARBON),
    ("CH4", CARBON),
]

PARAMS_SCHEMA = (
    "file_id bigint, total_cycles bigint, samples_per_cycle bigint, minutes_per_sample bigint, "
    "discard_minutes bigint, flow_rate double, soil_surface_area double, blank_mode string, "
    "blank_index bigint, set_at timestamp_ntz"
)


def params_row(file_id, cycles, samples, minutes, discard, flow, area, mode, index, set_at=datetime(2025, 1, 1)):
    return (file_id, cycles, samples, minutes, discard, flow, area, mode, index, set_at)


def make_archive(spark, files: dict[int, list[str]], params: list[tuple]) -> FluxArchive:
    """An archive whose files are given as lists of text lines (line_no = list position)."""
    lines = [(fid, i, text) for fid, rows in files.items() for i, text in enumerate(rows)]
    tables = LogArchive(
        log_lines=spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string"),
        log_files=spark.createDataFrame(
            [(fid, 1, f"site/2025-01-01/f{fid}.txt", datetime(2025, 1, 2)) for fid in files],
            "file_id bigint, analyser_id bigint, path string, received_at timestamp_ntz",
        ),
        run_params=spark.createDataFrame(params, PARAMS_SCHEMA),
        analysers=spark.createDataFrame([(1, "nox", "NX-1", "test-site")], "analyser_id bigint, family string, serial string, site string"),
        gas_headers=spark.createDataFrame(GAS_HEADERS, "header string, gas string"),
        gas_masses=spark.createDataFrame(GAS_MASSES, "gas string, molar_mass double"),
    )
    return FluxArchive(tables, chunk_rows=4)
