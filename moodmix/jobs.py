"""Registry of jobs, keyed by name."""

from moodmix.plans import (
    catalog,
    erasure,
    forecasts,
    hours,
    loading,
    models,
    playlists,
    profiles,
    quality,
    refresh,
    saved,
    search,
    usage,
    weather,
)
from moodmix.streaming import fresh, landing
from moodmix.streaming import requests as request_streams
from moodmix.streaming import usage as usage_streams
from moodmix.streaming import weather as weather_streams

_MODULES = (
    playlists,
    refresh,
    loading,
    quality,
    weather,
    hours,
    profiles,
    forecasts,
    search,
    saved,
    catalog,
    usage,
    erasure,
    models,
    landing,
    weather_streams,
    request_streams,
    fresh,
    usage_streams,
)

JOBS = {job.__name__: job for module in _MODULES for job in module.JOBS}
