"""kintrace: DataFrame operators for longitudinal records kept at many sites.

The library consolidates per-site extracts of an electronic medical record, resolves
the latest observation or the current version of an attribute, expands index
patients to their contacts through a relationship graph, applies eligibility rules
and publishes a contact follow-up line list.  Every function takes and returns
Spark DataFrames; nothing is collected to the driver.
"""

from kintrace.config import Codes, ReportParams, CODES, DEFAULT_PARAMS

__all__ = ["Codes", "ReportParams", "CODES", "DEFAULT_PARAMS"]
