"""Clinical codes and report parameters.

Generic operators know no codes; the report stages take them from here so that a
site with other dictionaries can pass its own `Codes`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _labels(pairs: tuple[tuple[int, str], ...]) -> dict[int, str]:
    return dict(pairs)


@dataclass(frozen=True)
class Codes:
    # Encounter type (by uuid) of the index-testing form.
    index_form_uuid: str = "4f215536-f90d-4e0c-81e1-074047eecd68"

    # Questions (concept ids).
    test_place: int = 21155
    index_test_date: int = 23879
    origin: int = 23877
    hiv_result: tuple[int, ...] = (23779, 23780)
    allocation: int = 1912
    test_offered: int = 165266
    test_accepted: int = 165267
    contact_identifier: int = 23781
    art_start: int = 1190
    not_found: int = 2031
    referral: int = 1460

    # Answers.
    yes: int = 1065
    positive: int = 703
    negative: int = 664
    # HIV results that count as a result; other answers are ignored.
    valid_results: tuple[int, ...] = (703, 664, 1067)
    # Test place answers that make an index form count.
    index_places: tuple[int, ...] = (21154, 6403)
    community: int = 6403
    # Baseline answers that count as untested (a null baseline is untested too).
    untested: tuple[int, ...] = (1067, 1066)

    # Relationship types expanded to contacts, and the two eligibility groups.
    contact_types: tuple[int, ...] = (3, 6, 12, 13, 14, 21)
    age_gated_types: tuple[int, ...] = (3, 6, 12, 13, 14)
    any_age_types: tuple[int, ...] = (21, 9)
    partner: int = 21
    age_limit: int = 15

    phone_attribute_type: int = 9
    tracked_cohort: int = 8
    default_location_property: str = "default_location"

    # HIV result labels; 1065 and 1066 can only appear if valid_results is widened.
    result_labels: dict[int, str] = field(default_factory=lambda: _labels((
        (703, "Positivo"), (664, "Negativo"), (1067, "Desconhecido"), (1065, "Sim"), (1066, "Não"),
    )))
    # Follow-up result labels; anything else becomes ''.
    followup_labels: dict[int, str] = field(default_factory=lambda: _labels((
        (703, "Positivo"), (664, "Negativo"), (1067, "Desconhecido"),
    )))
    # Test place labels.
    place_labels: dict[int, str] = field(default_factory=lambda: _labels((
        (21154, "Unidade Sanitária"), (6403, "Comunidade"),
    )))
    # Originating service labels.
    origin_labels: dict[int, str] = field(default_factory=lambda: _labels((
        (1597, "UATS"), (5271, "CPF"), (23876, "Enf. Cirurgia"), (23875, "Enf. Medicina"),
        (23874, "Enf. Pediatria"), (23873, "Triagem Adulto"), (23872, "Triagem Banco de Socorro"),
        (23871, "Banco de Socorro"), (1926, "Banco de Sangue"), (23868, "Estomatologia"),
        (6303, "VBG"), (23870, "Gabinete Médico"), (1596, "Consulta Externa"), (1987, "SAAJ"),
        (23878, "CPP"), (1978, "CPN"), (1872, "CCR"), (1414, "PNCTL"), (23869, "Maternidade"),
        (6423, "CCS"), (6142, "APSS-PP"),
    )))
    # Reasons a contact was not found (matched on the answer, under any question).
    not_found_labels: dict[int, str] = field(default_factory=lambda: _labels((
        (1366, "Óbito"), (2024, "Endereço errado"), (2026, "Mudou de casa"), (2011, "Viajou"),
        (2032, "Outros motivos"),
    )))


@dataclass(frozen=True)
class ReportParams:
    """Dates that bound a report run.

    start       first day of the reporting window (baseline facts lie before it)
    monitoring  last day of follow-up facts
    cutoff      last day of index forms and cohort enrolments
    as_of       the day ages are computed on
    """

    start: dt.date
    monitoring: dt.date
    cutoff: dt.date
    as_of: dt.date

    @classmethod
    def until(cls, last_day: dt.date, start: dt.date = dt.date(2024, 1, 1)) -> "ReportParams":
        return cls(start=start, monitoring=last_day, cutoff=last_day, as_of=last_day)

    @classmethod
    def today(cls, start: dt.date = dt.date(2024, 1, 1)) -> "ReportParams":
        return cls.until(dt.date.today(), start)


CODES = Codes()
DEFAULT_PARAMS = ReportParams.until(dt.date(2024, 12, 31))
