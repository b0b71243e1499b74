"""Column names, types and thresholds of the radio-observation / spectra catalogue preset."""

from __future__ import annotations

# Observations: columns cast to double in silver (NaN becomes null); band and projectID to text.
OBSERVATION_DOUBLES = [
    "srcid", "RA_peak_alma", "DEC_peak_alma", "RA_parent", "DEC_parent", "frequency", "beam_maj",
    "separation_prior", "flux_peak", "noise", "sn", "flux_aper", "eflux_aper", "z_phot_eazy", "zsp_best_avail",
]
OBSERVATION_TYPES = {**{c: "double" for c in OBSERVATION_DOUBLES}, "band": "string", "projectID": "string",
                     "id_new": "string"}
# Numeric observation columns profiled for data-quality reports.
PROFILE_COLUMNS = OBSERVATION_DOUBLES

# Spectra: silver types. ``valid`` is read from text, ``grade`` goes through double to int.
SPECTRA_TYPES = {"objid": "double", "ra": "double", "dec": "double", "zgrade": "double", "effexptm": "double",
                 "file": "string", "root": "string", "valid": "boolean", "grade": "int"}
SPECTRA_FILE_COLUMNS = ["objid", "ra", "dec", "file", "root", "valid", "grade", "zgrade", "effexptm", "grating",
                        "obs_time"]
# Columns of a spectrum carried into the cross-match table.
CROSSMATCH_PROBE_COLUMNS = ["objid", "ra", "dec", "catalogue_version", "root", "file", "zgrade"]

SOURCE_KEY = "id_new"
OBJECT_KEY = "objid"
PRIOR_POSITION = ("RA_parent", "DEC_parent")
SPECTRUM_POSITION = ("ra", "dec")

SECURE_GRADE = 3                 # only secure redshifts update the catalogue
MATCH_TOLERANCE_ARCSEC = 0.5     # a spectrum matches its nearest prior strictly below this
GATE_THRESHOLD = 0.90            # share of observations that must pass every gating rule
SPECTRA_FEED = "jwst_spectra"
# Seed feeds and their starting releases (checked at seeding, never ingested).
SEED_FEEDS = [("jwst_spectra", "v4.4")]

# Layer tables written by the scheduled refresh.
BRONZE_OBSERVATIONS = "bronze.observations"
BRONZE_SPECTRA = "bronze.spectra"
WATERMARKS = "control.watermarks"
SILVER_OBSERVATIONS = "silver.observations"
SILVER_SPECTRA = "silver.spectra"
CROSSMATCH = "silver.crossmatch"
GOLD = "gold.observations_specz"
QUARANTINE = "silver.spectra_quarantine"
RUN_REPORTS = "control.run_reports"
WITHDRAWN = "control.withdrawn_editions"
