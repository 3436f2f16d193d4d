"""Distances on the WGS-84 ellipsoid, implemented as built-in Spark expressions.

Consecutive GPS fixes are almost always close together. For those, the chord length plus a small
curvature correction is accurate to 0.01 mm. Only longer distances are solved iteratively, using
the series from T. Vincenty, "Direct and inverse solutions of geodesics on the ellipsoid"
(1975). Newton's method replaces that paper's iteration, so antipodal points also converge.

The formulas are SQL strings, which stay close to the paper's notation and need only one JVM call.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two defining constants of WGS-84.
EQUATORIAL_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563

ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
MEAN_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING / 3)
SHORT_LINE_M = 10_000

_MAX_ITERATIONS = 40
_A, _F, _E2 = (
    f"{value!r}D" for value in (EQUATORIAL_RADIUS_M, FLATTENING, ECCENTRICITY_SQUARED)
)


def geodesic_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the geodesic distance in metres between two positions, given the names of columns in degrees."""
    coords = [_degrees_sql(col_name) for col_name in (lat1, lon1, lat2, lon2)]
    chord = _chord_length_sql(*coords)
    return F.expr(
        f"if({chord} > {SHORT_LINE_M}, {_long_geodesic_sql(*coords)}, {_arc_length_sql(chord)})"
    )


def short_geodesic_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return ``geodesic_m`` up to ``SHORT_LINE_M`` and a rough estimate beyond, for short-distance threshold checks."""
    return F.expr(
        _arc_length_sql(
            _chord_length_sql(
                *(_degrees_sql(col_name) for col_name in (lat1, lon1, lat2, lon2))
            )
        )
    )


def chord_to_arc_m(chord: str) -> Column:
    """Convert a chord length of at most ``SHORT_LINE_M`` to the surface arc length in metres."""
    return F.expr(_arc_length_sql(chord))


def geodetic_to_ecef(lat: str, lon: str) -> tuple[Column, Column, Column]:
    """Convert a position to ECEF x, y and z in metres, avoiding special cases at the poles and the antimeridian."""
    parallel_radius, z = _meridian_coords_sql(_degrees_sql(lat))
    lon_rad = f"radians({_degrees_sql(lon)})"
    return (
        F.expr(f"{parallel_radius} * cos({lon_rad})"),
        F.expr(f"{parallel_radius} * sin({lon_rad})"),
        F.expr(z),
    )


def ecef_to_geodetic(x: str, y: str, z: str) -> tuple[Column, Column]:
    """Convert an ECEF position on, or within metres of, the surface to latitude and longitude."""
    return F.expr(f"degrees(atan2({z}, (1 - {_E2}) * hypot({x}, {y})))"), F.expr(
        f"degrees(atan2({y}, {x}))"
    )


def _degrees_sql(col_name: str) -> str:
    return f"double({col_name})"


def _meridian_coords_sql(lat: str) -> tuple[str, str]:
    normal_radius = f"({_A} / sqrt(1 - {_E2} * pow(sin(radians({lat})), 2)))"
    return (
        f"({normal_radius} * cos(radians({lat})))",
        f"({normal_radius} * (1 - {_E2}) * sin(radians({lat})))",
    )


def _chord_length_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    (p1, z1), (p2, z2) = _meridian_coords_sql(lat1), _meridian_coords_sql(lat2)
    lon_term = f"4 * {p1} * {p2} * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    return f"sqrt(pow({p1} - {p2}, 2) + pow({z1} - {z2}, 2) + {lon_term})"


def _arc_length_sql(chord: str) -> str:
    return f"({chord} * (1 + pow({chord} / {MEAN_RADIUS_M!r}D, 2) / 24))"


def _let_sql(body: str, **scopes: dict[str, str]) -> str:
    """Emulate let bindings in SQL. Scopes are evaluated once, in order; later expressions use ``scope.name``."""
    for scope, bindings in reversed(scopes.items()):
        fields = ", ".join(f"'{name}', {expr}" for name, expr in bindings.items())
        body = f"transform(array(named_struct({fields})), {scope} -> {body})[0]"
    return body


def _long_geodesic_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build distance SQL that iterates ``omega``, the longitude difference on the auxiliary sphere, to convergence."""
    initial_state = f"named_struct('omega', least(pi(), _e.span / (1 - {_F})), 'miss', 1D, 'metres', 0D)"
    return _let_sql(
        f"""aggregate(sequence(1, {_MAX_ITERATIONS}), {initial_state},
                      (_try, _i) -> if(abs(_try.miss) < 1e-8, _try, {_newton_step_sql()})).metres""",
        _reduced={
            "lat1": f"atan((1 - {_F}) * tan(radians({lat1})))",
            "lat2": f"atan((1 - {_F}) * tan(radians({lat2})))",
        },
        _e={
            "sin1": "sin(_reduced.lat1)",
            "cos1": "cos(_reduced.lat1)",
            "sin2": "sin(_reduced.lat2)",
            "cos2": "cos(_reduced.lat2)",
            "span": f"radians(180 - abs(180 - abs({lon2} - {lon1})))",
        },
    )


def _newton_step_sql() -> str:
    # The epsilon in sin_arc breaks the tie among equal-length geodesics between exact antipodes.
    # The distance is corrected for the longitude residual (miss) using Clairaut's relation.
    return _let_sql(
        f"""named_struct('omega', least(pi(), _try.omega + _r.miss / _r.slope), 'miss', _r.miss,
                         'metres', _r.metres + {_A} * _g.sin_azimuth * _r.miss)""",
        _s={
            "sin_arc": """sqrt(pow(_e.cos2 * sin(_try.omega), 2) + 1e-22
                               + pow(_e.cos1 * _e.sin2 - _e.sin1 * _e.cos2 * cos(_try.omega), 2))""",
            "cos_arc": "_e.sin1 * _e.sin2 + _e.cos1 * _e.cos2 * cos(_try.omega)",
        },
        _g={
            "arc": "atan2(_s.sin_arc, _s.cos_arc)",
            "sin_azimuth": "_e.cos1 * _e.cos2 * sin(_try.omega) / _s.sin_arc",
        },
        _q={"tilt": "greatest(1 - pow(_g.sin_azimuth, 2), 1e-16)"},
        _t={
            "mid": "_s.cos_arc - 2 * _e.sin1 * _e.sin2 / _q.tilt",
            "c": f"{_F} / 16 * _q.tilt * (4 + {_F} * (4 - 3 * _q.tilt))",
            "u": f"_q.tilt * {_E2} / (1 - {_E2})",
        },
        _v={
            "a": "1 + _t.u / 16384 * (4096 + _t.u * (-768 + _t.u * (320 - 175 * _t.u)))",
            "b": "_t.u / 1024 * (256 + _t.u * (-128 + _t.u * (74 - 47 * _t.u)))",
            "second": "_s.cos_arc * (2 * pow(_t.mid, 2) - 1)",
            "third": "_t.mid * (4 * pow(_s.sin_arc, 2) - 3) * (4 * pow(_t.mid, 2) - 3)",
        },
        _r={
            "miss": f"""_e.span - _try.omega + (1 - _t.c) * {_F} * _g.sin_azimuth
                        * (_g.arc + _t.c * _s.sin_arc * (_t.mid + _t.c * _v.second))""",
            "slope": f"""1 - {_F} * (1 - _q.tilt + _g.arc / _s.sin_arc
                         * (_e.cos1 * _e.cos2 * cos(_try.omega) - (1 - _q.tilt) * _s.cos_arc))""",
            "metres": f"""{_A} * (1 - {_F}) * _v.a * (_g.arc - _v.b * _s.sin_arc
                          * (_t.mid + _v.b / 4 * (_v.second - _v.b / 6 * _v.third)))""",
        },
    )
