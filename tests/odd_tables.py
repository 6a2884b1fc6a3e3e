"""Small input tables that cover edge cases. All test data is synthetic."""

import math
from datetime import date, datetime, timedelta
from functools import cache
from random import Random

from aidlens.schemas import MEASURES
from tests.support import encode_categories

# The keyword that predicts each label in the synthetic messages.
LABEL_KEYWORDS = {
    "related": "urgent",
    "well_dry": "wells",
    "tent_camp": "tents",
    "witness_account": "saw",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    " NA",
    "null",
    "   ",
    "?!",
    "We CANNOT, can't: H2O gonna cannots 2wanna",
    'a "quoted", \\"escaped\\" back\\slash\\',
    "line one\nline two\r\nline three\rend\n",
    "\ttab no-break separator ",
    "Él pidió ayuda, cafés e\u0301 川 🙏🙏 ВОДА",
    "Tents tents mice axes wells_dry",
    "go go go go",
    "water " * 3000 + "last",
]

EDGE_CASE_CATEGORIES = [
    None,
    "",
    "NA",
    encode_categories()[:-20],
    encode_categories() + ";",
    encode_categories() + "\n",
    encode_categories().upper(),
    encode_categories(related=10),
    encode_categories().replace("well_dry-0", "well_dry-٣"),
    encode_categories().replace(";tent_camp", "; tent_camp"),
    ";".join(reversed(encode_categories().split(";"))),
    ";" * 35,
]

MALFORMED_DATES = [
    None,
    "",
    "pending",
    "13/13/2020",
    "2020-02-30",
    "2020-6-1",
    " 2020-06-01",
    "6/1/2020\n",
    "6/1/20",
]


@cache
def odd_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    messages, categories = _generate_labelled_messages(rng)
    cities = _generate_cities(rng)
    return {
        "messages": messages,
        "message_categories": categories,
        "incoming_messages": _generate_requests(rng),
        "noun_lemmas": [
            {"form": form, "lemma": lemma}
            for form, lemmas in {
                "tents": ["tent"],
                "tent": ["ten"],
                "wells": ["well"],
                "mice": ["mouse", "mice"],
                "axes": ["axis", "axe", "ax_"],
                "cafés": ["Café"],
            }.items()
            for lemma in lemmas
        ],
        "case_reports": _generate_case_reports(rng),
        "health_measures": _generate_health_measures(rng, cities),
        "cities": cities,
    }


def _generate_labelled_text(rng: Random) -> tuple[str, dict[str, int]]:
    labels = [label for label in LABEL_KEYWORDS if rng.random() < 0.4]
    words = [LABEL_KEYWORDS[label] for label in labels] + rng.choices(
        "the road we here today please and".split(), k=4
    )
    rng.shuffle(words)
    return " ".join(words), dict.fromkeys(labels, 1)


def _generate_labelled_messages(rng: Random) -> tuple[list[dict], list[dict]]:
    messages, categories = [], []

    def add_message(message_id: int, texts: list, annotations: list) -> None:
        genre = rng.choice(
            ["direct", "direct", "news", "social", "Direct", "news ", "", "N/A", None]
        )
        original = rng.choice([None, "nan", "texte, d'origine"])
        messages.extend(
            {"id": message_id, "message": text, "original": original, "genre": genre}
            for text in texts
        )
        categories.extend(
            {"id": message_id, "categories": annotation} for annotation in annotations
        )

    for message_id in range(100, 260):
        text, label_values = _generate_labelled_text(rng)
        add_message(message_id, [text], [encode_categories(**label_values)])
    for message_id, text in enumerate(EDGE_CASE_TEXTS, start=300):
        add_message(message_id, [text], [encode_categories()])
    for message_id, annotation in enumerate(EDGE_CASE_CATEGORIES, start=400):
        add_message(message_id, ["urgent"], [annotation])
    add_message(-5, [], [encode_categories(), encode_categories(frost_harm=1)])
    add_message(1, ["no annotation"], [])
    add_message(2, ["the busy id"] * 100, [encode_categories()] * 3)
    add_message(
        3,
        ["urgent wells", "Urgent wells", "NA", None],
        [encode_categories(related=1), encode_categories(related=1, well_dry=7)],
    )
    add_message(4, ["a pet"], [encode_categories(related=2, pet_stranded=1)])
    return messages, categories


def _generate_requests(rng: Random) -> list[dict]:
    texts = (
        EDGE_CASE_TEXTS
        + ["unheard words only", "tents unheard wells"]
        + [_generate_labelled_text(rng)[0] for _ in range(30)]
    )
    # The timestamps span a daylight saving time gap in the test session's time zone.
    start = datetime(2020, 3, 7, 22, 0, 0, 123456)
    requests = [
        {
            "request_id": i,
            "received_at": start + timedelta(minutes=40 * i),
            "query_text": text,
        }
        for i, text in enumerate(texts)
    ]
    requests += requests[:3] + requests[-1:] * 25
    rng.shuffle(requests)
    return requests


def _generate_cities(rng: Random) -> list[dict]:
    def make_city(name: str, state: str, county: int | None, **overrides) -> dict:
        demographics = {
            "population": rng.randint(5000, 90000),
            "density": rng.uniform(200, 5000),
        }
        return (
            {
                "city": name,
                "state_id": state,
                "county_fips": county,
                "county_name": "Shire",
            }
            | demographics
            | overrides
        )

    cities = [
        make_city(f"Town {i}", ("AA", "BB", "NA")[i % 3], i // 2) for i in range(80)
    ]
    cities += [
        dict(cities[0]),
        make_city("Town 1", "BB", 7),
        make_city("Town 2", "CC", 8),
        make_city("Sainte-Él, Bay", "AA", 9, population=None),
        make_city("No county", "AA", None),
        make_city("No name", "AA", 10, county_name=None),
        make_city("Empty name", "AA", 10, county_name=""),
        make_city("No density", "AA", 11, density=None),
        make_city("NaN density", "AA", 11, density=math.nan),
        make_city("", "AA", 12),
        make_city("Deserted", "AA", 50, population=0),
        make_city("Uncounted", "AA", 51, population=None),
        *(make_city(f"Dropout {county}", "AA", county) for county in (52, 53, 54, 55)),
    ]
    return [row | {"id": i} for i, row in enumerate(cities)]


def _generate_case_reports(rng: Random) -> list[dict]:
    reports = []

    def add_report(
        county: int | None,
        day: date | str | None,
        cases: int | None,
        deaths: int | None = 0,
        **overrides,
    ) -> None:
        if isinstance(day, date):
            day = rng.choice(
                [
                    day.isoformat(),
                    f"{day.month}/{day.day}/{day.year}",
                    f"{day:%m/%d/%Y}",
                ]
            )
        defaults = {
            "country_short_name": "United States",
            "data_source_name": "Office",
            "published_at": datetime(2020, 8, 1, rng.randrange(3), 30, 0, 250),
        }
        counts = {"people_positive_cases_count": cases, "people_death_count": deaths}
        reports.append(
            {"county_fips_number": county, "report_date": day}
            | counts
            | defaults
            | overrides
        )

    for county in [*range(40), 50, 51, 52, 53, 99999]:
        first_case_date = date(2020, 2, 22) + timedelta(county % 9)
        for offset in {-2, 0, 1, 14, 85, 86, 99, 100} - {52: {86}, 53: {100}}.get(
            county, set()
        ):
            cases = max(0, 1 + offset * rng.randint(20, 30))
            add_report(
                county,
                first_case_date + timedelta(offset),
                cases,
                cases // rng.randint(10, 40),
            )
    add_report(0, date(2020, 6, 1), 2400, 70)
    add_report(0, date(2020, 5, 18), 2000, None)
    add_report(9, date(2020, 6, 1), None, None)
    add_report(1, date(2020, 2, 1), -3)
    add_report(1, date(2020, 2, 2), None)
    add_report(54, date(2020, 6, 1), 0)
    add_report(None, date(2020, 6, 1), 5)
    for country in ("united states", "Elsewhere", None):
        add_report(2, date(2020, 2, 1), 9, country_short_name=country)
    for malformed_date in MALFORMED_DATES:
        add_report(3, malformed_date, 10**6)
    add_report(60, "pending", 1)
    add_report(61, "0001-01-01", 1)
    add_report(62, "12/31/9999", 1)
    for i in range(170):
        cases, deaths = rng.choice([None, 1, 2]), rng.choice([None, 1])
        add_report(
            99999, date(2020, 6, 1), cases, deaths, data_source_name=f"Office {i % 4}"
        )
    rng.shuffle(reports)
    return reports


def _generate_health_measures(rng: Random, cities: list[dict]) -> list[dict]:
    rows = []

    def add_measure(
        name: str | None,
        state: str | None,
        code: str,
        value: float | None,
        population: int | None,
        **overrides,
    ) -> None:
        descriptions = {
            "measure": f"Share with {code}",
            "short_question_text": code.title(),
            "category": code[-1:],
        }
        geography = {
            "uniqueid": f"{name}/{state}",
            "geographiclevel": "City",
            "cityname": name,
            "stateabbr": state,
        }
        rows.append(
            geography
            | {"measureid": code, "data_value": value, "populationcount": population}
            | descriptions
            | overrides
        )

    city_keys = dict.fromkeys((city["city"], city["state_id"]) for city in cities)
    for name, state in [
        *city_keys,
        ("town 3", "AA"),
        ("Town 3 ", "AA"),
        (None, "AA"),
        ("Town 3", None),
    ]:
        for measure in MEASURES:
            if (measure, state) != ("paptest", "BB") and (measure, name) != (
                "soda",
                "Town 20",
            ):
                add_measure(
                    name, state, measure.upper(), round(rng.uniform(5, 60), 1), 1000
                )
    for value in (None, math.nan, math.inf, -math.inf):
        add_measure("Town 3", "AA", "AIRWAY", value, 500)
    add_measure(
        "Town 3", "AA", "SODA", 50.0, 3000, measure="Another wording", category=None
    )
    add_measure("Town 3", "AA", "JOINTS", 99.0, None, measure="", category="")
    add_measure("Town 3", "AA", "airway", 1.0, 10)
    add_measure("Town 3", "AA", "", 1.0, 10)
    add_measure("Town 4", "BB", "PAPTEST", 30.0, 0)
    for value, population in [(10.0, 100), (20.0, 300), (math.nan, 5), (40.0, None)]:
        add_measure("Town 3", "AA", "SODA", value, population, geographiclevel="Tract")
    add_measure("Town 3", "AA", "WALKING", 12.0, None, geographiclevel="Tract")
    return rows + rows[:1] * 700
