"""Rule constants of the weather-to-music mapping.

These values define the product's behaviour and are stated here once, as data.
"""

# WMO weather codes per condition; null and every other code is "Neutral".
CONDITION_CODES = {
    "Clear": [0],
    "Cloudy": [1, 2, 3],
    "Rain": [51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 80, 81, 82],
    "Snow": [71, 73, 75, 77, 85, 86],
    "Thunderstorm": [95, 96, 99],
}
NEUTRAL = "Neutral"

# Mood table: mood name -> genres searched for it.  Lookups are exact and
# case-sensitive; a miss falls back to the "Neutral" entry.
MOOD_GENRES = {
    "Energize": ["pop", "dance", "electronic"],
    "Calm": ["acoustic", "jazz", "lo-fi"],
    "Reflective": ["indie", "alternative"],
    "Melancholy": ["blues", "sad", "piano"],
    "Intense": ["rock", "metal", "punk"],
    "Neutral": ["chill", "ambient"],
}

# Offline default that replaces an unusable observation as a whole.
OFFLINE = {"condition": "Neutral", "temperature": 15.0, "wind_speed": 10.0, "hour": 12,
           "description": "Offline Mode"}

# Profile starting point before day-part and condition rules.
START_VALENCE = 0.5
START_ENERGY = 0.5
START_TEMPO = 110.0
START_GENRES = ["pop"]
NIGHT_GENRES = ["deep-house", "ambient", "minimal-techno"]
MAX_SEED_GENRES = 5

# Condition-specific seed genres (Clear and Rain depend on the day part).
CLEAR_GENRES = {"Morning": ["acoustic", "folk", "singer-songwriter"],
                "Day": ["pop", "disco", "summer"],
                "Night": ["tropical-house", "synth-pop"]}
CLOUDY_GENRES = ["indie", "alternative", "lo-fi"]
RAIN_NIGHT_GENRES = ["jazz", "piano", "sleep"]
RAIN_GENRES = ["blues", "soul", "r-n-b"]
SNOW_GENRES = ["classical", "ambient", "christmas"]
THUNDER_GENRES = ["rock", "metal", "soundtracks"]

# Micro-adjustments.
WIND_THRESHOLD = 20.0        # km/h; strictly above adds half the wind speed to tempo
COLD_THRESHOLD = 5.0         # degrees C; strictly below is cold
COLD_ACOUSTICNESS = 0.7
WARM_ACOUSTICNESS = 0.2
TRACK_LIMIT = 20

# Playlist job parameters.
PER_SEARCH_LIMIT = 50        # hits returned by one search
DESIRED_COUNT = 20           # tracks wanted per playlist
MIN_TRACKS = 5               # fewer sampled tracks reject the request
PREVIEW_COUNT = 6
SEED = 42
DEFAULT_MARKET = "AT"
PREVIEW_SENTINEL = ("System", "Preview Unavailable", "")
STATUS_CREATED = "Playlist Created!"
STATUS_NO_OWNER = "Creation Error"
GUEST_NAME = "Guest"
DEFAULT_DISPLAY_NAME = "Music Lover"


# Features by which a track's distance from a profile's targets is measured; tempo counts per 100 BPM.
AUDIO_FEATURES = ("valence", "energy", "acousticness", "tempo")
TEMPO_SPAN = 100.0


def all_genres() -> list[str]:
    """Every genre named by the profile rules and the mood table, sorted."""
    names = set(START_GENRES) | set(NIGHT_GENRES) | set(CLOUDY_GENRES) | set(RAIN_NIGHT_GENRES)
    names |= set(RAIN_GENRES) | set(SNOW_GENRES) | set(THUNDER_GENRES)
    for lst in CLEAR_GENRES.values():
        names |= set(lst)
    for lst in MOOD_GENRES.values():
        names |= set(lst)
    return sorted(names)
