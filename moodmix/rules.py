"""Business rules that map weather to moods and moods to audio profiles."""

from typing import NamedTuple

# WMO weather codes for each condition. Unlisted and null codes map to Neutral.
CONDITION_CODES = {
    "Clear": (0,),
    "Cloudy": (1, 2, 3),
    "Rain": (51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 80, 81, 82),
    "Snow": (71, 73, 75, 77, 85, 86),
    "Thunderstorm": (95, 96, 99),
}
DEFAULT_CONDITION = "Neutral"
CONDITIONS = (*CONDITION_CODES, DEFAULT_CONDITION)

# Local hours for each daypart. All other hours, including 18, map to Night.
DAYPART_HOURS = {
    "Morning": range(5, 12),
    "Day": range(12, 18),
    "Evening": range(19, 23),
}
DEFAULT_DAYPART = "Night"


class AudioProfile(NamedTuple):
    """Base audio targets and genres for a mood, before wind and temperature adjustments."""

    valence: float
    energy: float
    tempo: float
    genres: str


# Audio profile for each weather mood. Genre lists are ordered and comma-separated.
WEATHER_MOODS = {
    "Clear Morning": AudioProfile(0.8, 0.3, 110.0, "acoustic,folk,singer-songwriter"),
    "Clear Day": AudioProfile(0.8, 0.7, 110.0, "pop,disco,summer"),
    "Clear Evening": AudioProfile(0.8, 0.4, 100.0, "pop"),
    "Clear Night": AudioProfile(0.8, 0.4, 110.0, "tropical-house,synth-pop"),
    "Cloudy Morning": AudioProfile(0.5, 0.3, 110.0, "indie,alternative,lo-fi"),
    "Cloudy Day": AudioProfile(0.5, 0.7, 110.0, "indie,alternative,lo-fi"),
    "Cloudy Evening": AudioProfile(0.5, 0.4, 100.0, "indie,alternative,lo-fi"),
    "Cloudy Night": AudioProfile(0.5, 0.4, 110.0, "indie,alternative,lo-fi"),
    "Rain Morning": AudioProfile(0.3, 0.2, 110.0, "blues,soul,r-n-b"),
    "Rain Day": AudioProfile(0.3, 0.6, 110.0, "blues,soul,r-n-b"),
    "Rain Evening": AudioProfile(0.3, 0.3, 100.0, "blues,soul,r-n-b"),
    "Rain Night": AudioProfile(0.3, 0.3, 110.0, "jazz,piano,sleep"),
    "Snow Morning": AudioProfile(0.6, 0.3, 80.0, "classical,ambient,christmas"),
    "Snow Day": AudioProfile(0.6, 0.3, 80.0, "classical,ambient,christmas"),
    "Snow Evening": AudioProfile(0.6, 0.3, 80.0, "classical,ambient,christmas"),
    "Snow Night": AudioProfile(0.6, 0.3, 80.0, "classical,ambient,christmas"),
    "Thunderstorm Morning": AudioProfile(0.2, 0.9, 110.0, "rock,metal,soundtracks"),
    "Thunderstorm Day": AudioProfile(0.2, 0.9, 110.0, "rock,metal,soundtracks"),
    "Thunderstorm Evening": AudioProfile(0.2, 0.9, 100.0, "rock,metal,soundtracks"),
    "Thunderstorm Night": AudioProfile(0.2, 0.9, 110.0, "rock,metal,soundtracks"),
    "Neutral Morning": AudioProfile(0.5, 0.3, 110.0, "pop"),
    "Neutral Day": AudioProfile(0.5, 0.7, 110.0, "pop"),
    "Neutral Evening": AudioProfile(0.5, 0.4, 100.0, "pop"),
    "Neutral Night": AudioProfile(0.5, 0.4, 110.0, "deep-house,ambient,minimal-techno"),
}

# Genres for the moods that a user can request by name.
NAMED_MOODS = {
    "Energize": "pop,dance,electronic",
    "Calm": "acoustic,jazz,lo-fi",
    "Reflective": "indie,alternative",
    "Melancholy": "blues,sad,piano",
    "Intense": "rock,metal,punk",
    "Neutral": "chill,ambient",
}
FALLBACK_MOOD = "Neutral"
FALLBACK_GENRES = NAMED_MOODS[FALLBACK_MOOD]

GENRE_LISTS = tuple(
    sorted(
        {profile.genres for profile in WEATHER_MOODS.values()}
        | set(NAMED_MOODS.values())
    )
)
SEARCHED_GENRES = tuple(
    sorted({genre for genres in GENRE_LISTS for genre in genres.split(",")})
)

# High wind (km/h) raises the target tempo; low temperature (°C) raises acousticness.
WINDY_THRESHOLD = 20.0
WIND_TEMPO_FACTOR = 0.5
COLD_THRESHOLD = 5.0
COLD_ACOUSTICNESS = 0.7
MILD_ACOUSTICNESS = 0.2

# Fallback values for when no usable weather data is available.
OFFLINE_WEATHER = {
    "condition": "Neutral",
    "temperature": 15.0,
    "wind_speed": 10.0,
    "local_hour": 12,
}
OFFLINE_DESCRIPTION = "Offline Mode"

# Search and playlist sizes.
DEFAULT_MARKET = "AT"
PAGE_SIZE = 50
SEARCH_SIZE = 25
PLAYLIST_SIZE = 20
MIN_PLAYLIST_SIZE = 5
PREVIEW_SIZE = 6
SUMMARY_GENRE_COUNT = 3

NAME_TEMPLATE = "Weather mix: {condition}"
DEFAULT_SEED = 42
