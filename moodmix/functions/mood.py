"""Map weather to moods, and moods to audio targets and genres. Arguments are column names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr

from moodmix import rules
from moodmix.functions.expressions import map_lookup

_CONDITION_BY_CODE = {
    code: condition
    for condition, codes in rules.CONDITION_CODES.items()
    for code in codes
}
_DAYPART_BY_HOUR = {
    hour: daypart for daypart, hours in rules.DAYPART_HOURS.items() for hour in hours
}


def classify_condition(weather_code: str = "weather_code") -> Column:
    """Map a weather code to one of six conditions. Null and unknown codes map to Neutral."""
    return map_lookup(weather_code, _CONDITION_BY_CODE, rules.DEFAULT_CONDITION)


def assign_daypart(local_hour: str = "local_hour") -> Column:
    """Map the local hour to Morning, Day, Evening or Night."""
    return map_lookup(local_hour, _DAYPART_BY_HOUR, rules.DEFAULT_DAYPART)


def mood_label(condition: str = "condition", daypart: str = "daypart") -> Column:
    """Build a weather mood label, like ``Rain Night``."""
    return concat_ws(" ", condition, daypart)


def target_valence(mood: str = "mood") -> Column:
    """Return the mood's target valence (musical positivity), from 0 to 1."""
    return _mood_attribute(mood, "valence")


def target_energy(mood: str = "mood") -> Column:
    """Return the mood's target energy (intensity), from 0 to 1."""
    return _mood_attribute(mood, "energy")


def target_tempo(mood: str = "mood", wind_speed: str = "wind_speed") -> Column:
    """Return the target BPM: the mood's base tempo, plus half the total wind speed when windy."""
    wind_boost = f"if({wind_speed} > {rules.WINDY_THRESHOLD}D, {wind_speed} * {rules.WIND_TEMPO_FACTOR}D, 0)"
    return _mood_attribute(mood, "tempo") + expr(wind_boost)


def target_acousticness(temperature: str = "temperature") -> Column:
    """Return the target acousticness, from 0 to 1. A null temperature is treated as mild."""
    cold = rules.COLD_ACOUSTICNESS
    mild = rules.MILD_ACOUSTICNESS
    return expr(f"if({temperature} < {rules.COLD_THRESHOLD}D, {cold}D, {mild}D)")


def seed_genres(mood: str = "mood") -> Column:
    """Return a weather mood's genres as an ordered, comma-separated string."""
    return _mood_attribute(mood, "genres")


def named_mood_genres(
    name: str, moods: Mapping[str, str] = rules.NAMED_MOODS
) -> Column:
    """The genres of a mood asked for by its exact name; the fallback genres for any other text."""
    return map_lookup(name, moods, moods[rules.FALLBACK_MOOD])


def is_named_mood(name: str, moods: Mapping[str, str] = rules.NAMED_MOODS) -> Column:
    """Return whether the name exactly matches a named mood."""
    return map_lookup(name, moods).isNotNull()


def _mood_attribute(mood: str, field: str) -> Column:
    values = {
        label: getattr(profile, field) for label, profile in rules.WEATHER_MOODS.items()
    }
    return map_lookup(mood, values)
