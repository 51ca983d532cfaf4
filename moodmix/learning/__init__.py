"""Models that impute missing catalog and weather data, and personalise playlists."""
