"""Map projections and datum shifts as chains of SQL expressions.

The formulas follow Snyder, "Map Projections: A Working Manual" (1987). The transverse Mercator uses Krueger's series
as given by Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011). The series are truncated at the
fourth power of the third flattening, which is accurate to well under a millimetre. The oblique projections follow
IOGP Guidance Note 7-2, and the New Zealand Map Grid follows Reilly (1973).
"""

from __future__ import annotations

import cmath
import math
from collections.abc import Sequence
from dataclasses import dataclass

from swellframe.functions.geojson import map_positions
from swellframe.functions.positions import signed_longitude
from swellframe.functions.sql import let
from swellframe.functions.sql import literal as num
from swellframe.functions.values import clamp
from swellframe.model.crs import WGS84, Crs
from swellframe.model.geometry import FULL_TURN

Pair = tuple[str, str]

# Row j holds the coefficients of n, n^2, n^3 and n^4 in the amplitude of sin(2 j angle); n is the third flattening.
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)
_AUTHALIC_TO_GEODETIC = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (0, 46 / 45, 152 / 945, -11966 / 14175),
    (0, 0, 3044 / 2835, 3802 / 14175),
    (0, 0, 0, 6059 / 4725),
)
_KRUEGER_FORWARD = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_KRUEGER_INVERSE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)

# Krueger's series stop converging beyond this projected distance from the central meridian, in earth radii.
_TRANSVERSE_LIMIT = 1.5

# Coefficients of powers 1 to 6 in the complex series of the New Zealand Map Grid.
_NEW_ZEALAND_SERIES = (
    0.7557853228,
    0.249204646 + 0.003371507j,
    -0.001541739 + 0.041058560j,
    -0.10162907 + 0.01727609j,
    -0.26623489 - 0.36249218j,
    -0.6870983 - 1.1651967j,
)

# Within this many radians of the origin, the series above is one-to-one and three Newton iterations invert it.
_SERIES_REACH, _NEWTON_STEPS = 0.35, 3


class Steps(dict[str, str]):
    """Named intermediate SQL expressions, each of which may reference earlier ones."""

    def add(self, expression: str) -> str:
        name = f"_crs{len(self)}"
        self[name] = expression
        return name


def build_conversion(
    x: str, y: str, source: Crs, target: Crs, wrap: bool = True
) -> tuple[Steps, str, str]:
    """Return the steps that convert a position from ``source`` to ``target``, and the final x and y expressions.

    If ``wrap`` is true, longitudes from an inverse projection are normalized to -180..180; otherwise they may
    exceed 180.
    """
    steps = Steps()
    x, y = f"double({x})", f"double({y})"
    if source == target:
        return steps, x, y
    if not source.is_geographic:
        east = steps.add(f"{x} * {num(source.to_meter)} - {num(source.x_0)}")
        north = steps.add(f"{y} * {num(source.to_meter)} - {num(source.y_0)}")
        dlon, latitude = _create_projection(source, steps).inverse(east, north)
        x = steps.add(f"degrees({dlon}) + {num(source.lon_0)}")
        y = steps.add(f"degrees({latitude})")
        x = steps.add(signed_longitude(x)) if wrap else x
    if source.towgs84 != target.towgs84:
        x, y = _shift_datum(x, y, source, target, steps)
    if not target.is_geographic:
        dlon = steps.add(
            f"radians({signed_longitude(steps.add(f'{x} - {num(target.lon_0)}'))})"
        )
        east, north = _create_projection(target, steps).forward(
            dlon, steps.add(f"radians({y})")
        )
        x = f"(({east}) + {num(target.x_0)}) / {num(target.to_meter)}"
        y = f"(({north}) + {num(target.y_0)}) / {num(target.to_meter)}"
    return steps, x, y


def convert_rings(rings: str, source: Crs, target: Crs) -> str:
    """Reproject every position in ``rings``. Geometries that cross the antimeridian stay contiguous."""
    if source == target:
        return rings
    steps, x, y = build_conversion("_p.x", "_p.y", source, target, wrap=False)
    return map_positions(rings, let(f"named_struct('x', {x}, 'y', {y})", **steps))


def map_span(crs: Crs) -> tuple[float, float] | None:
    """Return the x range of a CRS whose x axis wraps around the globe, or None for any other CRS."""
    if crs.is_geographic:
        return 0.0, FULL_TURN
    if not crs.is_cylindrical:
        return None
    half_width = math.pi * crs.a * _create_projection(crs, Steps()).equator_scale()
    return (crs.x_0 - half_width) / crs.to_meter, (crs.x_0 + half_width) / crs.to_meter


@dataclass
class _Projection:
    """Base class for converting between (dlon, latitude) in radians and (east, north) in metres from the origin.

    ``dlon`` is the longitude east of the central meridian.
    """

    crs: Crs
    steps: Steps

    def __post_init__(self) -> None:
        f = self.crs.flattening
        self.e, self.n = math.sqrt(f * (2 - f)), f / (2 - f)

    def forward(self, dlon: str, latitude: str) -> Pair:
        raise NotImplementedError

    def inverse(self, east: str, north: str) -> Pair:
        raise NotImplementedError

    def amplitudes(self, table: Sequence[Sequence[float]]) -> list[float]:
        return [
            sum(c * self.n**power for power, c in enumerate(row, start=1))
            for row in table
        ]

    def geodetic(
        self, auxiliary_latitude: str, table: Sequence[Sequence[float]]
    ) -> str:
        angle = self.steps.add(auxiliary_latitude)
        terms = [
            f"{num(c)} * sin({2 * j} * {angle})"
            for j, c in enumerate(self.amplitudes(table), start=1)
            if c
        ]
        return " + ".join([angle, *terms])

    def parallel_radius(self, lat_deg: float) -> float:
        """Return the radius of a parallel as a fraction of the equatorial radius."""
        return math.cos(math.radians(lat_deg)) / math.sqrt(
            1 - (self.e * math.sin(math.radians(lat_deg))) ** 2
        )

    def equator_scale(self) -> float:
        return (
            self.crs.k
            if self.crs.lat_ts is None
            else self.parallel_radius(self.crs.lat_ts)
        )

    def isometric(self, latitude: str) -> str:
        ellipsoid_term = (
            f" - {num(self.e)} * atanh({num(self.e)} * sin({latitude}))"
            if self.e
            else ""
        )
        return self.steps.add(f"atanh(sin({latitude})){ellipsoid_term}")

    def isometric_at(self, lat_deg: float) -> float:
        sine = math.sin(math.radians(lat_deg))
        return (
            math.inf * sine
            if abs(sine) == 1
            else math.atanh(sine) - self.e * math.atanh(self.e * sine)
        )

    def from_isometric(self, isometric: str) -> str:
        return self.geodetic(f"atan(sinh({isometric}))", _CONFORMAL_TO_GEODETIC)

    def zone_area(self, latitude: str) -> str:
        """Compute Snyder's q, which is proportional to the area between the equator and ``latitude``."""
        sine = self.steps.add(f"sin({latitude})")
        e = num(self.e)
        ellipsoid_q = f"(1 - {e} * {e}) * ({sine} / (1 - {e} * {e} * {sine} * {sine}) + atanh({e} * {sine}) / {e})"
        return self.steps.add(ellipsoid_q if self.e else f"2 * {sine}")

    def zone_area_at(self, lat_deg: float) -> float:
        sine, e = math.sin(math.radians(lat_deg)), self.e
        return (
            (1 - e * e) * (sine / (1 - (e * sine) ** 2) + math.atanh(e * sine) / e)
            if e
            else 2 * sine
        )

    def authalic(self, zone_area: str) -> str:
        return f"asin({clamp(self.steps.add(f'({zone_area}) / {num(self.zone_area_at(90))}'), '-1D', '1D')})"

    def from_zone_area(self, zone_area: str) -> str:
        return self.geodetic(self.authalic(zone_area), _AUTHALIC_TO_GEODETIC)


class _Equirectangular(_Projection):
    @property
    def width(self) -> str:
        return num(self.crs.a * self.equator_scale())

    def equator_scale(self) -> float:
        return math.cos(math.radians(self.crs.lat_ts or 0))

    def forward(self, dlon: str, latitude: str) -> Pair:
        return (
            f"{self.width} * {dlon}",
            f"{num(self.crs.a)} * ({latitude} - radians({num(self.crs.lat_0)}))",
        )

    def inverse(self, east: str, north: str) -> Pair:
        return (
            f"{east} / {self.width}",
            f"{north} / {num(self.crs.a)} + radians({num(self.crs.lat_0)})",
        )


class _Mercator(_Projection):
    def forward(self, dlon: str, latitude: str) -> Pair:
        radius = num(self.crs.a * self.equator_scale())
        return f"{radius} * {dlon}", f"{radius} * {self.isometric(latitude)}"

    def inverse(self, east: str, north: str) -> Pair:
        radius = num(self.crs.a * self.equator_scale())
        return f"{east} / {radius}", self.from_isometric(f"{north} / {radius}")


class _EqualAreaCylinder(_Projection):
    def forward(self, dlon: str, latitude: str) -> Pair:
        a, k = self.crs.a, self.equator_scale()
        return (
            f"{num(a * k)} * {dlon}",
            f"{num(a / (2 * k))} * {self.zone_area(latitude)}",
        )

    def inverse(self, east: str, north: str) -> Pair:
        a, k = self.crs.a, self.equator_scale()
        return f"{east} / {num(a * k)}", self.from_zone_area(
            f"{north} * {num(2 * k / a)}"
        )


class _TransverseMercator(_Projection):
    def __post_init__(self) -> None:
        super().__post_init__()
        n = self.n
        origin = math.atan(math.sinh(self.isometric_at(self.crs.lat_0)))
        terms = (
            c * math.sin(2 * j * origin)
            for j, c in enumerate(self.amplitudes(_KRUEGER_FORWARD), start=1)
        )
        self.radius = num(
            self.crs.k * self.crs.a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        )
        self.origin = num(origin + sum(terms))

    def forward(self, dlon: str, latitude: str) -> Pair:
        tan_conformal = self.steps.add(f"sinh({self.isometric(latitude)})")
        eta = f"atanh(sin({dlon}) / sqrt(1 + {tan_conformal} * {tan_conformal}))"
        eta, xi = self._series(
            eta, f"atan2({tan_conformal}, cos({dlon}))", _KRUEGER_FORWARD
        )
        return f"{self.radius} * {eta}", f"{self.radius} * ({xi} - {self.origin})"

    def inverse(self, east: str, north: str) -> Pair:
        xi = f"{north} / {self.radius} + {self.origin}"
        eta, xi = self._series(f"{east} / {self.radius}", xi, _KRUEGER_INVERSE)
        latitude = self.geodetic(
            f"asin(sin({xi}) / cosh({eta}))", _CONFORMAL_TO_GEODETIC
        )
        return f"atan2(sinh({eta}), cos({xi}))", latitude

    def _series(self, eta: str, xi: str, table: Sequence[Sequence[float]]) -> Pair:
        """Add the sum of c[j] sin(2 j z) to z = xi + i eta, evaluating it as sin(2z) times a cubic in cos(2z).

        ``eta`` and ``xi`` are the normalized easting and northing, in Karney's notation.
        """
        add = self.steps.add
        eta, xi = add(eta), add(xi)
        exp_2eta = add(
            f"IF(abs({eta}) <= {num(_TRANSVERSE_LIMIT)}, exp(2 * {eta}), NULL)"
        )
        sine = add(f"sin(2 * {xi})")
        cosine = add(f"cos(2 * {xi})")
        sinh = f"(({exp_2eta} - 1 / {exp_2eta}) / 2)"
        cosh = f"(({exp_2eta} + 1 / {exp_2eta}) / 2)"
        re = add(f"{cosine} * {cosh}")
        im = add(f"-{sine} * {sinh}")
        c1, c2, c3, c4 = self.amplitudes(table)
        p0, p1, p2, p3 = map(num, (c1 - c3, 2 * c2 - 4 * c4, 4 * c3, 8 * c4))
        re2, im2 = f"{re} * {re}", f"{im} * {im}"
        cubic_re = add(
            f"{p0} + {p1} * {re} + {p2} * ({re2} - {im2}) + {p3} * {re} * ({re2} - 3 * {im2})"
        )
        cubic_im = add(f"{im} * ({p1} + 2 * {p2} * {re} + {p3} * (3 * {re2} - {im2}))")
        return (
            add(
                f"{eta} + {sine} * {cosh} * {cubic_im} + {cosine} * {sinh} * {cubic_re}"
            ),
            add(
                f"{xi} + {sine} * {cosh} * {cubic_re} - {cosine} * {sinh} * {cubic_im}"
            ),
        )


class _Conic(_Projection):
    """Base class for conic projections, in which parallels are concentric arcs around the apex.

    ``cone`` is the cone constant, the fraction of a full circle that the arcs span. All radii take its sign.
    """

    cone: float
    origin_radius: float

    def radius(self, latitude: str) -> str:
        raise NotImplementedError

    def latitude(self, distance: str) -> str:
        raise NotImplementedError

    def forward(self, dlon: str, latitude: str) -> Pair:
        radius = self.steps.add(self.radius(latitude))
        angle = f"{num(self.cone)} * {dlon}"
        return (
            f"{radius} * sin({angle})",
            f"{num(self.origin_radius)} - {radius} * cos({angle})",
        )

    def inverse(self, east: str, north: str) -> Pair:
        sign = num(math.copysign(1, self.cone))
        south = f"({num(self.origin_radius)} - {north})"
        distance = self.steps.add(f"hypot({east}, {south})")
        return (
            f"atan2({sign} * {east}, {sign} * {south}) / {num(self.cone)}",
            self.latitude(distance),
        )


class _ConformalConic(_Conic):
    """Lambert conformal conic projection, including the polar stereographic as a limiting case."""

    def __post_init__(self) -> None:
        super().__post_init__()
        crs = self.crs
        m = self.parallel_radius
        psi = self.isometric_at
        if crs.method == "stere":
            self.cone, std_lat = math.copysign(1, crs.lat_0), crs.lat_ts
        elif crs.lat_1 == crs.lat_2:
            self.cone, std_lat = math.sin(math.radians(crs.lat_1)), crs.lat_1
        else:
            self.cone, std_lat = (
                math.log(m(crs.lat_1) / m(crs.lat_2))
                / (psi(crs.lat_2) - psi(crs.lat_1)),
                crs.lat_1,
            )
        if std_lat is None:
            scale = 2 / math.sqrt(
                (1 + self.e) ** (1 + self.e) * (1 - self.e) ** (1 - self.e)
            )
        else:
            scale = m(std_lat) * math.exp(self.cone * psi(std_lat))
        self.equator_radius = crs.k * crs.a * scale / self.cone
        self.origin_radius = self.equator_radius * math.exp(-self.cone * psi(crs.lat_0))

    def radius(self, latitude: str) -> str:
        return f"{num(self.equator_radius)} * exp({num(-self.cone)} * {self.isometric(latitude)})"

    def latitude(self, distance: str) -> str:
        log_ratio = f"IF({distance} = 0, double('inf'), -ln({distance} / {num(abs(self.equator_radius))}))"
        return self.from_isometric(f"{log_ratio} / {num(self.cone)}")


class _EqualAreaConic(_Conic):
    """Albers equal-area conic projection, including the polar azimuthal equal-area as a limiting case."""

    def __post_init__(self) -> None:
        super().__post_init__()
        crs = self.crs
        m = self.parallel_radius
        q = self.zone_area_at
        lat_1, lat_2 = (
            (crs.lat_1, crs.lat_2) if crs.method == "aea" else (crs.lat_0, crs.lat_0)
        )
        if lat_1 == lat_2:
            self.cone = math.sin(math.radians(lat_1))
        else:
            self.cone = (m(lat_1) ** 2 - m(lat_2) ** 2) / (q(lat_2) - q(lat_1))
        self.apex = m(lat_1) ** 2 + self.cone * q(lat_1)
        self.origin_radius = (
            crs.a * math.sqrt(max(self.apex - self.cone * q(crs.lat_0), 0)) / self.cone
        )

    def radius(self, latitude: str) -> str:
        scaled_radius_sq = (
            f"{num(self.apex)} - {num(self.cone)} * {self.zone_area(latitude)}"
        )
        return f"{num(self.crs.a / self.cone)} * sqrt(abs({scaled_radius_sq}))"

    def latitude(self, distance: str) -> str:
        scaled_radius_sq = f"pow({distance} * {num(self.cone / self.crs.a)}, 2)"
        return self.from_zone_area(
            f"({num(self.apex)} - {scaled_radius_sq}) / {num(self.cone)}"
        )


class _ObliqueEqualArea(_Projection):
    """Non-polar Lambert azimuthal equal-area projection, computed on the authalic sphere."""

    def __post_init__(self) -> None:
        super().__post_init__()
        beta_0 = math.asin(self.zone_area_at(self.crs.lat_0) / self.zone_area_at(90))
        radius = self.crs.a * math.sqrt(self.zone_area_at(90) / 2)
        scale = (
            self.crs.a
            * self.parallel_radius(self.crs.lat_0)
            / (radius * math.cos(beta_0))
        )
        self.sin0, self.cos0 = num(math.sin(beta_0)), num(math.cos(beta_0))
        self.width, self.height = num(radius * scale), num(radius / scale)

    def forward(self, dlon: str, latitude: str) -> Pair:
        beta = self.steps.add(self.authalic(self.zone_area(latitude)))
        denominator = (
            f"1 + {self.sin0} * sin({beta}) + {self.cos0} * cos({beta}) * cos({dlon})"
        )
        scale = self.steps.add(f"sqrt(try_divide(2, {denominator}))")
        return (
            f"{self.width} * {scale} * cos({beta}) * sin({dlon})",
            f"{self.height} * {scale} * ({self.cos0} * sin({beta}) - {self.sin0} * cos({beta}) * cos({dlon}))",
        )

    def inverse(self, east: str, north: str) -> Pair:
        u = f"({east} / {self.width})"
        v = f"({north} / {self.height})"
        chord_squared = self.steps.add(f"{u} * {u} + {v} * {v}")
        cos_arc = f"(1 - {chord_squared} / 2)"
        cos_half_arc = self.steps.add(f"sqrt(1 - {chord_squared} / 4)")
        sin_beta = f"({cos_arc} * {self.sin0} + {v} * {cos_half_arc} * {self.cos0})"
        dlon = f"atan2({u} * {cos_half_arc}, {self.cos0} * {cos_arc} - {v} * {cos_half_arc} * {self.sin0})"
        return dlon, self.from_zone_area(f"{sin_beta} * {num(self.zone_area_at(90))}")


class _ConformalSphere(_Projection):
    """Base class for double projections via the Gauss conformal sphere that best fits at the projection centre.

    On the sphere, a position is a unit vector in the east-north-up frame at the centre.
    """

    def __post_init__(self) -> None:
        super().__post_init__()
        e2 = self.e**2
        origin = math.radians(self.crs.lat_0)
        self.stretch = math.sqrt(1 + e2 * math.cos(origin) ** 4 / (1 - e2))
        self.centre = math.asin(math.sin(origin) / self.stretch)
        self.offset = num(
            math.atanh(math.sin(self.centre))
            - self.stretch * self.isometric_at(self.crs.lat_0)
        )
        self.radius = num(
            self.crs.k
            * self.crs.a
            * math.sqrt(1 - e2)
            / (1 - e2 * math.sin(origin) ** 2)
        )

    def flattened(self, east: str, north: str, up: str) -> Pair:
        raise NotImplementedError

    def lifted(self, x: str, y: str) -> tuple[str, str, str]:
        raise NotImplementedError

    def forward(self, dlon: str, latitude: str) -> Pair:
        isometric = self.steps.add(
            f"{num(self.stretch)} * {self.isometric(latitude)} + {self.offset}"
        )
        sphere_dlon = f"{num(self.stretch)} * {dlon}"
        east, radial = (
            self.steps.add(f"{f}({sphere_dlon}) / cosh({isometric})")
            for f in ("sin", "cos")
        )
        up, north = self.turned(radial, f"tanh({isometric})", self.centre)
        x, y = self.flattened(east, north, up)
        return f"{self.radius} * {x}", f"{self.radius} * {y}"

    def inverse(self, east: str, north: str) -> Pair:
        east, north, up = self.lifted(
            f"({east} / {self.radius})", f"({north} / {self.radius})"
        )
        radial, sine = self.turned(up, north, -self.centre)
        isometric = (
            f"(atanh({clamp(sine, '-1D', '1D')}) - {self.offset}) / {num(self.stretch)}"
        )
        return f"atan2({east}, {radial}) / {num(self.stretch)}", self.from_isometric(
            isometric
        )

    def turned(self, x: str, y: str, angle: float) -> Pair:
        """Return a vector's components after rotating the axes by ``angle`` from x towards y."""
        cos = num(math.cos(angle))
        sin = num(math.sin(angle))
        add = self.steps.add
        return add(f"{x} * {cos} + {y} * {sin}"), add(f"{y} * {cos} - {x} * {sin}")


class _ObliqueStereographic(_ConformalSphere):
    def flattened(self, east: str, north: str, up: str) -> Pair:
        return f"try_divide(2 * {east}, 1 + {up})", f"try_divide(2 * {north}, 1 + {up})"

    def lifted(self, x: str, y: str) -> tuple[str, str, str]:
        scale = self.steps.add(f"1 + ({x} * {x} + {y} * {y}) / 4")
        return f"({x} / {scale})", f"({y} / {scale})", f"(2 / {scale} - 1)"


class _ObliqueMercator(_ConformalSphere):
    """Hotine oblique Mercator along any great circle. The Swiss projection is the case with a 90-degree azimuth."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self.alpha, self.gamma = math.radians(self.crs.alpha), math.radians(
            self.crs.gamma
        )
        self.start = num(
            math.atan(math.tan(self.centre) / math.cos(self.alpha))
            if self.crs.no_uoff
            else 0.0
        )

    def flattened(self, east: str, north: str, up: str) -> Pair:
        axial, lateral = self.turned(north, east, self.alpha)
        return self.turned(
            f"(atan2({axial}, {up}) + {self.start})", f"atanh({lateral})", -self.gamma
        )[::-1]

    def lifted(self, x: str, y: str) -> tuple[str, str, str]:
        u, v = self.turned(y, x, self.gamma)
        axial, up = (f"({f}({u} - {self.start}) / cosh({v}))" for f in ("sin", "cos"))
        north, east = self.turned(axial, f"tanh({v})", -self.alpha)
        return east, north, up


class _NewZealandMapGrid(_Projection):
    """New Zealand Map Grid: (north + i east) is a polynomial in (isometric latitude + i longitude).

    All coordinates are relative to the origin. Complex numbers use polar form, with modulus ``size`` and argument
    ``angle``, so each power takes a single step.
    """

    def forward(self, dlon: str, latitude: str) -> Pair:
        size, angle = self._polar(
            f"({self.isometric(latitude)} - {num(self.isometric_at(self.crs.lat_0))})",
            dlon,
        )
        north, east = self._polynomial(
            [0, *_NEW_ZEALAND_SERIES], self._in_reach(size), angle
        )
        return f"{num(self.crs.a)} * {east}", f"{num(self.crs.a)} * {north}"

    def inverse(self, east: str, north: str) -> Pair:
        """Solve p(w) = z by Newton's method, using the update w' = (z + w p'(w) - p(w)) / p'(w)."""
        real, imaginary = (f"({coord} / {num(self.crs.a)})" for coord in (north, east))
        size, angle = self._polar(
            *(f"{part} / {num(_NEW_ZEALAND_SERIES[0])}" for part in (real, imaginary))
        )
        for _ in range(_NEWTON_STEPS):
            offset = self._polynomial(
                [0, *(n * c for n, c in enumerate(_NEW_ZEALAND_SERIES))], size, angle
            )
            deriv = self._polynomial(
                [n * c for n, c in enumerate(_NEW_ZEALAND_SERIES, 1)], size, angle
            )
            numerator = f"{imaginary} + {offset[1]}, {real} + {offset[0]}"
            denominator = f"{deriv[1]}, {deriv[0]}"
            size = self.steps.add(
                f"try_divide(hypot({numerator}), hypot({denominator}))"
            )
            angle = self.steps.add(f"atan2({numerator}) - atan2({denominator})")
        size = self._in_reach(size)
        isometric = f"{size} * cos({angle}) + {num(self.isometric_at(self.crs.lat_0))}"
        return f"{size} * sin({angle})", self.from_isometric(isometric)

    def _polar(self, real: str, imaginary: str) -> Pair:
        return self.steps.add(f"hypot({real}, {imaginary})"), self.steps.add(
            f"atan2({imaginary}, {real})"
        )

    def _in_reach(self, size: str) -> str:
        return self.steps.add(f"IF({size} <= {num(_SERIES_REACH)}, {size}, NULL)")

    def _polynomial(
        self, coefficients: Sequence[complex], size: str, angle: str
    ) -> Pair:
        """Evaluate a complex polynomial and return its real and imaginary parts."""

        def sum_terms(trig_fn: str) -> str:
            total = "0D"
            for power, c in reversed(list(enumerate(coefficients))):
                term = (
                    f"{num(abs(c))} * {trig_fn}({power} * {angle} + {num(cmath.phase(c))}) + "
                    if c
                    else ""
                )
                total = f"({term}{size} * {total})"
            return self.steps.add(total)

        return sum_terms("cos"), sum_terms("sin")


def _create_projection(crs: Crs, steps: Steps) -> _Projection:
    projections_by_method = {
        "eqc": _Equirectangular,
        "merc": _Mercator,
        "cea": _EqualAreaCylinder,
        "tmerc": _TransverseMercator,
        "lcc": _ConformalConic,
        "stere": _ConformalConic,
        "sterea": _ObliqueStereographic,
        "omerc": _ObliqueMercator,
        "nzmg": _NewZealandMapGrid,
        "aea": _EqualAreaConic,
        "laea": _EqualAreaConic if abs(crs.lat_0) == 90 else _ObliqueEqualArea,
    }
    return projections_by_method[crs.method](crs, steps)


def _shift_datum(
    longitude: str, latitude: str, source: Crs, target: Crs, steps: Steps
) -> Pair:
    """Convert to geocentric coordinates, apply both Helmert transformations, and convert back by Bowring's formula."""
    source_datum, target_datum = (
        crs if crs.towgs84 else WGS84 for crs in (source, target)
    )
    lon = f"radians({longitude})"
    lat = f"radians({latitude})"
    e2 = source_datum.flattening * (2 - source_datum.flattening)
    normal = steps.add(
        f"{num(source_datum.a)} / sqrt(1 - {num(e2)} * pow(sin({lat}), 2))"
    )
    x = steps.add(f"{normal} * cos({lat}) * cos({lon})")
    y = steps.add(f"{normal} * cos({lat}) * sin({lon})")
    z = steps.add(f"{normal} * {num(1 - e2)} * sin({lat})")
    for helmert_params in filter(
        None, (source.towgs84, [-param for param in target.towgs84])
    ):
        dx, dy, dz = map(num, helmert_params[:3])
        rx, ry, rz = (
            num(math.radians(arcseconds / 3600)) for arcseconds in helmert_params[3:6]
        )
        scale = num(1 + helmert_params[6] * 1e-6)
        x, y, z = (
            steps.add(f"{dx} + {scale} * ({x} - {rz} * {y} + {ry} * {z})"),
            steps.add(f"{dy} + {scale} * ({y} + {rz} * {x} - {rx} * {z})"),
            steps.add(f"{dz} + {scale} * ({z} - {ry} * {x} + {rx} * {y})"),
        )
    a = target_datum.a
    b = target_datum.a * (1 - target_datum.flattening)
    axis_distance = steps.add(f"hypot({x}, {y})")
    reduced_lat = steps.add(f"atan2({z} * {num(a)}, {axis_distance} * {num(b)})")
    numerator = f"{z} + {num((a * a - b * b) / b)} * pow(sin({reduced_lat}), 3)"
    denominator = (
        f"{axis_distance} - {num((a * a - b * b) / a)} * pow(cos({reduced_lat}), 3)"
    )
    return steps.add(f"degrees(atan2({y}, {x}))"), steps.add(
        f"degrees(atan2({numerator}, {denominator}))"
    )
