"""Coordinate reference systems, given by EPSG code, PROJ text or well-known text."""

from __future__ import annotations

import math
import re
from dataclasses import astuple, dataclass, field, replace
from typing import Any

from swellframe.errors import CrsError

METHODS = (
    "longlat",
    "merc",
    "tmerc",
    "lcc",
    "stere",
    "sterea",
    "omerc",
    "nzmg",
    "aea",
    "laea",
    "cea",
    "eqc",
)

# Semi-major axis in metres and inverse flattening of the ellipsoids, by their PROJ names.
ELLIPSOIDS = {
    "WGS84": (6378137.0, 298.257223563),
    "GRS80": (6378137.0, 298.257222101),
    "airy": (6377563.396, 299.3249646),
    "bessel": (6377397.155, 299.1528128),
    "clrk66": (6378206.4, 294.9786982),
    "intl": (6378388.0, 297.0),
    "krass": (6378245.0, 298.3),
}

# Datums as an ellipsoid and, where they differ from WGS84 by more than about a metre, a Helmert shift.
DATUMS = {
    "WGS84": "+ellps=WGS84",
    "NAD83": "+ellps=GRS80",
    "NAD27": "+ellps=clrk66 +towgs84=-8,160,176",
    "ED50": "+ellps=intl +towgs84=-87,-98,-121",
    "OSGB36": "+ellps=airy +towgs84=446.448,-125.157,542.06,0.15,0.247,0.842,-20.489",
    "nzgd49": "+ellps=intl +towgs84=59.47,-5.04,187.44,0.47,-0.1,1.024,-4.5993",
    "potsdam": "+ellps=bessel +towgs84=598.1,73.7,418.2,0.202,0.045,-2.455,6.7",
    "amersfoort": "+ellps=bessel +towgs84=565.417,50.3319,465.552,-0.398957,0.343988,-1.8774,4.0725",
    "CH1903": "+ellps=bessel +towgs84=674.374,15.056,405.346",
}

# How well-known text names those datums; matched in lower case, with letters and digits only.
WKT_DATUMS = {
    "WGS84": r"wgs(19)?84|worldgeodeticsystem1984",
    "NAD83": (
        r"nad83|northamerican(datum)?1983|etrs(19)?89|europeanterrestrialreferencesystem1989|nzgd2000"
        r"|newzealandgeodeticdatum2000|gda(94|1994|2020)|geocentricdatumofaustralia(1994|2020)"
        r"|sweref99|sirgas2000|cgcs2000|china2000|jgd20(00|11)|japanesegeodeticdatum20(00|11)"
    ),
    "NAD27": r"nad27|northamerican(datum)?1927",
    "ED50": r"ed50|european(datum)?1950",
    "OSGB36": r"osgb(19)?36|ordnancesurveyofgreatbritain1936",
    "nzgd49": r"nzgd(19)?49|newzealand(geodeticdatum)?1949",
    "potsdam": r"dhdn|deutscheshauptdreiecksnetz",
    "amersfoort": r"amersfoort",
    "CH1903": r"ch1903",
}

# The sine of a latitude beyond this cannot be told from a pole's.
_NEAR_POLE = 89.9999

METRES_PER_UNIT = {"m": 1.0, "km": 1000.0, "ft": 0.3048, "us-ft": 1200 / 3937}

# PROJ definitions of the EPSG codes in common use for marine and climate data. Others can be given as text.
EPSG_DEFINITIONS = {
    2056: "+proj=somerc +lat_0=46.9524055556 +lon_0=7.4395833333 +x_0=2600000 +y_0=1200000 +datum=CH1903",
    2105: "+proj=tmerc +lat_0=-36.879722222 +lon_0=174.764166667 +k=0.9999 +x_0=400000 +y_0=800000 +ellps=GRS80",
    2154: "+proj=lcc +lat_0=46.5 +lon_0=3 +lat_1=49 +lat_2=44 +x_0=700000 +y_0=6600000 +ellps=GRS80",
    2157: "+proj=tmerc +lat_0=53.5 +lon_0=-8 +k=0.99982 +x_0=600000 +y_0=750000 +ellps=GRS80",
    2180: "+proj=tmerc +lon_0=19 +k=0.9993 +x_0=500000 +y_0=-5300000 +ellps=GRS80",
    2193: "+proj=tmerc +lon_0=173 +k=0.9996 +x_0=1600000 +y_0=10000000 +ellps=GRS80",
    2953: "+proj=sterea +lat_0=46.5 +lon_0=-66.5 +k=0.999912 +x_0=2500000 +y_0=7500000 +ellps=GRS80",
    3005: "+proj=aea +lat_0=45 +lon_0=-126 +lat_1=50 +lat_2=58.5 +x_0=1000000 +ellps=GRS80",
    3006: "+proj=utm +zone=33 +ellps=GRS80",
    3031: "+proj=stere +lat_0=-90 +lat_ts=-71",
    3034: "+proj=lcc +lat_0=52 +lon_0=10 +lat_1=35 +lat_2=65 +x_0=4000000 +y_0=2800000 +ellps=GRS80",
    3035: "+proj=laea +lat_0=52 +lon_0=10 +x_0=4321000 +y_0=3210000 +ellps=GRS80",
    3067: "+proj=utm +zone=35 +ellps=GRS80",
    3112: "+proj=lcc +lon_0=134 +lat_1=-18 +lat_2=-36 +ellps=GRS80",
    3338: "+proj=aea +lat_0=50 +lon_0=-154 +lat_1=55 +lat_2=65 +ellps=GRS80",
    3395: "+proj=merc",
    3413: "+proj=stere +lat_0=90 +lat_ts=70 +lon_0=-45",
    3577: "+proj=aea +lon_0=132 +lat_1=-18 +lat_2=-36 +ellps=GRS80",
    3832: "+proj=merc +lon_0=150",
    3851: "+proj=lcc +lat_0=-41 +lon_0=173 +lat_1=-37.5 +lat_2=-44.5 +x_0=3000000 +y_0=7000000 +ellps=GRS80",
    3857: "+proj=merc +R=6378137",
    3976: "+proj=stere +lat_0=-90 +lat_ts=-70",
    3978: "+proj=lcc +lat_0=49 +lon_0=-95 +lat_1=49 +lat_2=77 +ellps=GRS80",
    3994: "+proj=merc +lon_0=100 +lat_ts=-41",
    3995: "+proj=stere +lat_0=90 +lat_ts=71",
    4087: "+proj=eqc",
    4150: "+proj=longlat +datum=CH1903",
    4167: "+proj=longlat +ellps=GRS80",
    4230: "+proj=longlat +datum=ED50",
    4258: "+proj=longlat +ellps=GRS80",
    4267: "+proj=longlat +datum=NAD27",
    4269: "+proj=longlat +ellps=GRS80",
    4272: "+proj=longlat +datum=nzgd49",
    4277: "+proj=longlat +datum=OSGB36",
    4283: "+proj=longlat +ellps=GRS80",
    4289: "+proj=longlat +datum=amersfoort",
    4314: "+proj=longlat +datum=potsdam",
    4326: "+proj=longlat",
    4490: "+proj=longlat +ellps=GRS80",
    4674: "+proj=longlat +ellps=GRS80",
    5070: "+proj=aea +lat_0=23 +lon_0=-96 +lat_1=29.5 +lat_2=45.5 +ellps=GRS80",
    6668: "+proj=longlat +ellps=GRS80",
    6931: "+proj=laea +lat_0=90",
    6932: "+proj=laea +lat_0=-90",
    6933: "+proj=cea +lat_ts=30",
    7844: "+proj=longlat +ellps=GRS80",
    21781: "+proj=somerc +lat_0=46.9524055556 +lon_0=7.4395833333 +x_0=600000 +y_0=200000 +datum=CH1903",
    26931: "+proj=omerc +no_uoff +lat_0=57 +lonc=-133.6666666667 +alpha=323.1301023611 +k=0.9999 +x_0=5000000"
    " +y_0=-5000000 +ellps=GRS80",
    27200: "+proj=nzmg +datum=nzgd49",
    27700: "+proj=tmerc +lat_0=49 +lon_0=-2 +k=0.9996012717 +x_0=400000 +y_0=-100000 +datum=OSGB36",
    28992: "+proj=sterea +lat_0=52.1561605556 +lon_0=5.3876388889 +k=0.9999079 +x_0=155000 +y_0=463000"
    " +datum=amersfoort",
    32661: "+proj=stere +lat_0=90 +k=0.994 +x_0=2000000 +y_0=2000000",
    32761: "+proj=stere +lat_0=-90 +k=0.994 +x_0=2000000 +y_0=2000000",
}

# Families of UTM zones: the EPSG code is the base plus the zone.
UTM_FAMILIES = (
    (7800, range(46, 60), "+south +ellps=GRS80"),
    (23000, range(28, 39), "+datum=ED50"),
    (25800, range(28, 38), "+ellps=GRS80"),
    (26700, range(1, 23), "+datum=NAD27"),
    (26900, range(1, 24), "+ellps=GRS80"),
    (27200, range(58, 61), "+south +datum=nzgd49"),
    (28300, range(48, 59), "+south +ellps=GRS80"),
    (31954, range(11, 23), "+ellps=GRS80"),
    (31960, range(17, 26), "+south +ellps=GRS80"),
    (32600, range(1, 61), ""),
    (32700, range(1, 61), "+south"),
)
EPSG_DEFINITIONS |= {
    base + zone: f"+proj=utm +zone={zone} {rest}"
    for base, zones, rest in UTM_FAMILIES
    for zone in zones
}

# Germany's Gauss-Krüger zones, which are three degrees wide.
EPSG_DEFINITIONS |= {
    31464 + zone: f"+proj=tmerc +lon_0={3 * zone} +x_0={zone}500000 +datum=potsdam"
    for zone in range(2, 6)
}

# The series of the New Zealand Map Grid holds for this origin and ellipsoid alone.
NEW_ZEALAND_MAP_GRID = {
    "lat_0": -41,
    "lon_0": 173,
    "x_0": 2_510_000,
    "y_0": 6_023_150,
    "a": 6378388,
    "rf": 297,
}

# How well-known text, versions 1 and 2, names the methods and parameters; matched in lower case with spaces.
WKT_METHODS = {
    "tmerc": r"transverse mercator|gauss kruger",
    "webmerc": r"popular visualisation pseudo mercator|mercator auxiliary sphere",
    "merc": r"mercator( [12]sp| \(variant [ab]\))?",
    "lcc": r"lambert (conformal conic|conic conformal)( \(?[12]sp\)?)?",
    "stere": r"polar stereographic( \(variant [ab]\))?|stereographic (north|south) pole",
    "sterea": r"(oblique|double) stereographic",
    "omerc": r"hotine oblique mercator (azimuth center|\(variant b\))|oblique mercator",
    "omerc_natural": r"hotine oblique mercator( azimuth natural origin| \(variant a\))?",
    "somerc": r"swiss oblique (cylindrical|mercator)",
    "nzmg": r"new zealand map grid",
    "aea": r"albers( conic)?( equal area)?",
    "laea": r"lambert azimuthal equal area",
    "cea": r"(lambert )?cylindrical equal area",
    "eqc": r"equirectangular|equidistant cylindrical|plate carree",
}
WKT_PARAMETERS = {
    "lat_0": r"latitude of ((natural |false )?origin|center|projection centre)",
    "lon_0": r"central meridian|longitude of ((natural |false )?origin|center|projection centre)",
    "lat_1": r"standard parallel 1|latitude of (1st )?standard parallel",
    "lat_2": r"standard parallel 2|latitude of 2nd standard parallel",
    "alpha": r"azimuth( of initial line| at projection centre)?",
    "gamma": r"rectified grid angle|angle from rectified to skew grid",
    "k": r"scale factor( at natural origin| on initial line| at projection centre)?",
    "x_0": r"false easting|easting at (false origin|projection centre)",
    "y_0": r"false northing|northing at (false origin|projection centre)",
}


@dataclass(frozen=True)
class Crs:
    """A reference system. The fields carry their PROJ names; angles are degrees and offsets metres.

    An oblique Mercator's central line leaves the centre at the azimuth ``alpha``, and runs at ``gamma`` on the map.
    With ``no_uoff`` its origin is not the centre but where that line meets the equator.
    """

    method: str
    a: float
    flattening: float
    lon_0: float = 0.0
    lat_0: float = 0.0
    lat_1: float = 0.0
    lat_2: float = 0.0
    lat_ts: float | None = None
    k: float = 1.0
    x_0: float = 0.0
    y_0: float = 0.0
    to_meter: float = 1.0
    alpha: float = 0.0
    gamma: float = 0.0
    no_uoff: bool = False
    towgs84: tuple[float, ...] = ()
    epsg: int | None = field(default=None, compare=False)
    text: str = field(default="", compare=False)

    @staticmethod
    def parse(value: Any) -> Crs:
        """Read ``2193``, ``"EPSG:2193"``, PROJ text, well-known text or an object with ``to_wkt``. None is WGS84."""
        if isinstance(value, Crs):
            return value
        text = (
            value.to_wkt()
            if hasattr(value, "to_wkt")
            else str(4326 if value is None else value)
        )
        try:
            return _parse(text.strip())
        except (LookupError, ValueError, TypeError, ArithmeticError) as error:
            raise CrsError(
                f"Reference system {text!r:.120} is not supported: {error}"
            ) from error

    @property
    def is_geographic(self) -> bool:
        return self.method == "longlat"

    @property
    def is_cylindrical(self) -> bool:
        """Whether x depends on longitude alone and y on latitude alone, so that a box is one in degrees too."""
        return self.method in ("merc", "cea", "eqc")

    @property
    def stamp(self) -> int | str | None:
        """What a catalog entry records: nothing for WGS84, else the EPSG code, else the definition text."""
        return None if self.epsg == 4326 else self.epsg or self.text


# A plain dict, since a function under `functools.cache` cannot be sent along with a task.
_CRS_CACHE: dict[str, Crs] = {}


def _parse(text: str) -> Crs:
    return _CRS_CACHE.get(text) or _CRS_CACHE.setdefault(text, _read(text))


def _read(text: str) -> Crs:
    if code := re.fullmatch(
        r"(?:(?:urn:ogc:def:crs:)?epsg::?)?(\d+)", text, re.IGNORECASE
    ):
        if int(code[1]) not in EPSG_DEFINITIONS:
            raise ValueError(
                "the code is not built in; give its PROJ text or well-known text"
            )
        return replace(
            _crs_from_params(_parse_proj_params(EPSG_DEFINITIONS[int(code[1])])),
            epsg=int(code[1]),
            text=text,
        )
    named = re.search(r'(?:AUTHORITY|ID)\["EPSG",\s*"?(\d+)"?\]\s*\]$', text)
    if named and int(named[1]) in EPSG_DEFINITIONS:
        return _parse(named[1])
    crs = _crs_from_params(
        _parse_proj_params(text) if text.startswith("+") else _parse_wkt_params(text)
    )
    codes = (
        [int(named[1])]
        if named
        else [code for code in EPSG_DEFINITIONS if _parse(str(code)) == crs]
    )
    return replace(crs, epsg=codes[0] if len(codes) == 1 else None, text=text)


def _parse_proj_params(text: str) -> dict[str, Any]:
    terms = dict(re.findall(r"\+([A-Za-z]\w*)=?(\S*)", text))
    return (
        _parse_proj_params(DATUMS[terms["datum"]]) | terms
        if "datum" in terms
        else terms
    )


def _parse_wkt_params(text: str) -> dict[str, Any]:
    def named_numbers(keyword: str) -> list[tuple[str, str]]:
        return re.findall(rf'\b(?:{keyword})\["([^"]*)"(?:,\s*([-+\d.eE]+))?', text)

    def term_for(name: str, patterns: dict[str, str]) -> str:
        spelling = name.lower().replace("_", " ")
        return next(
            (
                term
                for term, pattern in patterns.items()
                if re.fullmatch(pattern, spelling)
            ),
            spelling,
        )

    a, rf = re.findall(
        r'(?:SPHEROID|ELLIPSOID)\["[^"]*",\s*([\d.]+),\s*([\d.]+)', text
    )[0]
    terms: dict[str, Any] = {"proj": "longlat", "a": a, "rf": rf}
    stated = re.findall(r"TOWGS84\[([^\]]*)\]", text)
    terms["towgs84"] = (
        stated[0]
        if stated
        else _lookup_datum_shift(named_numbers("DATUM|ENSEMBLE")[0][0])
    )
    terms |= {"pm": degrees for _, degrees in named_numbers("PRIMEM") if float(degrees)}
    if not (methods := named_numbers("PROJECTION|METHOD")):
        return terms
    terms |= {
        term_for(name, WKT_PARAMETERS): float(value)
        for name, value in named_numbers("PARAMETER")
    }
    unit = float(named_numbers("UNIT|LENGTHUNIT")[-1][1])
    terms |= {"proj": term_for(methods[0][0], WKT_METHODS), "to_meter": unit}
    terms |= {offset: terms.get(offset, 0.0) * unit for offset in ("x_0", "y_0")}
    if terms["proj"] == "stere":
        true_scale = terms.pop("lat_1", terms.get("lat_0"))
        terms |= {"lat_ts": true_scale, "lat_0": 90.0 if true_scale > 0 else -90.0}
    elif terms["proj"] in ("merc", "cea", "eqc") and "lat_1" in terms:
        terms["lat_ts"] = terms.pop("lat_1")
    return terms


def _lookup_datum_shift(name: str) -> str:
    """The shift of a datum that is only named. Guessing none could misplace positions by hundreds of metres."""
    spelling = re.sub(r"^d_|ensemble$|[^a-z0-9]", "", name.lower())
    for datum, pattern in WKT_DATUMS.items():
        if re.fullmatch(pattern, spelling):
            return _parse_proj_params(DATUMS[datum]).get("towgs84", "0")
    raise ValueError(f"the datum {name!r} is not known; state its shift with TOWGS84")


def _crs_from_params(terms: dict[str, Any]) -> Crs:
    method = terms["proj"]
    if method == "utm":
        method = "tmerc"
        northing = 1e7 if "south" in terms else 0
        terms = terms | {
            "lon_0": 6 * int(terms["zone"]) - 183,
            "k": 0.9996,
            "x_0": 5e5,
            "y_0": northing,
        }
    elif method == "webmerc":
        method, terms = "merc", terms | {"R": ELLIPSOIDS["WGS84"][0]}
    elif method == "latlong":
        method = "longlat"
    elif method == "somerc":
        method, terms = "omerc", terms | {"alpha": 90, "gamma": 90}
    elif method in ("omerc", "omerc_natural"):
        origin = (
            {"no_uoff": ""} if method == "omerc_natural" or "no_off" in terms else {}
        )
        method, terms = (
            "omerc",
            {"gamma": terms["alpha"], "lon_0": terms.get("lonc", 0)} | terms | origin,
        )
    elif method == "nzmg":
        terms = terms | NEW_ZEALAND_MAP_GRID
    if (
        method not in METHODS
        or method == "stere"
        and abs(float(terms.get("lat_0", 0))) != 90
    ):
        raise ValueError(
            f"the methods are {', '.join(METHODS)}, with stere at a pole only"
        )
    if (
        "pm" in terms
        or terms.get("axis", "enu") != "enu"
        or terms.get("nadgrids", "@null") != "@null"
    ):
        raise ValueError(
            "other prime meridians, turned axes and shift grids are not available"
        )
    plain = (
        "lon_0",
        "lat_0",
        "lat_1",
        "x_0",
        "y_0",
        *(("alpha", "gamma") if method == "omerc" else ()),
    )
    numbers = {name: float(terms[name]) for name in plain if name in terms}
    shift = tuple(map(float, terms.get("towgs84", "0").split(",")))
    crs = Crs(
        method,
        *_ellipsoid(terms),
        **numbers,
        lat_2=float(terms.get("lat_2", terms.get("lat_1", 0))),
        lat_ts=(
            None
            if float(terms.get("lat_ts", 0)) in (0, 90, -90)
            else float(terms["lat_ts"])
        ),
        k=float(terms.get("k", terms.get("k_0", 1))),
        to_meter=float(terms.get("to_meter", METRES_PER_UNIT[terms.get("units", "m")])),
        no_uoff="no_uoff" in terms,
        towgs84=(shift + (0.0,) * 7)[:7] if any(shift) else (),
    )
    if broken := [rule for rule, holds in _rules(crs).items() if not holds]:
        raise ValueError(broken[0])
    return crs


def _rules(crs: Crs) -> dict[str, bool]:
    """What the formulas need of a definition, so that one that cannot work is refused here and not in a job."""
    numbers = [
        value for value in (*astuple(crs), *crs.towgs84) if isinstance(value, float)
    ]
    latitudes = (crs.lat_0, crs.lat_1, crs.lat_2, crs.lat_ts or 0)
    tilt = crs.lat_1 + crs.lat_2
    gap = crs.lat_1 - crs.lat_2
    off_poles = (
        max(abs(crs.lat_1), abs(crs.lat_2), -math.copysign(1, tilt) * crs.lat_0)
        < _NEAR_POLE
    )
    return {
        "all numbers must be finite": all(map(math.isfinite, numbers)),
        "sizes, scales and units must be above 0": all(
            1e-9 < size < 1e12 for size in (crs.a, crs.k, crs.to_meter)
        ),
        "the flattening must lie from 0 to 0.1": 0 <= crs.flattening <= 0.1,
        "latitudes must lie within 90 degrees": max(map(abs, latitudes)) <= 90
        and abs(latitudes[-1]) < _NEAR_POLE,
        "the central meridian must lie within 360 degrees": abs(crs.lon_0) <= 360,
        "the standard parallels must span a cone": (
            crs.method not in ("lcc", "aea")
            or abs(tilt) > 1e-4
            and not 0 < abs(gap) < 1e-4
        ),
        "a conformal cone has no parallel at a pole, nor its origin at the far one": crs.method
        != "lcc"
        or off_poles,
        "an oblique projection is not centred on a pole": (
            crs.method not in ("sterea", "omerc") or abs(crs.lat_0) < _NEAR_POLE
        ),
    }


def _ellipsoid(terms: dict[str, Any]) -> tuple[float, float]:
    if "R" in terms:
        return float(terms["R"]), 0.0
    if "b" in terms:
        return float(terms["a"]), 1 - float(terms["b"]) / float(terms["a"])
    a, rf = (
        map(float, (terms["a"], terms.get("rf", 0)))
        if "a" in terms
        else ELLIPSOIDS[terms.get("ellps", "WGS84")]
    )
    return a, 1 / rf if rf else 0.0


WGS84 = Crs.parse(4326)
