"""Pin cleaning rules shared by the batch and streaming jobs."""

from feedclean.schema import CLEAN_COLUMNS

# Placeholder text that the scraper writes when a field's value is missing.
PLACEHOLDERS = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "follower_count": "User Info Error",
    "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "image_src": "Image src error.",
}

# A record with fewer than MIN_CONTENT_FIELDS of these fields populated is dropped as sparse.
CONTENT_FIELDS = ("title", "description", "tag_list")
MIN_CONTENT_FIELDS = 2

# Records with the same content key are duplicates, regardless of their detail fields.
CONTENT_KEY = ("unique_id", *CONTENT_FIELDS)
DETAIL_FIELDS = tuple(name for name in CLEAN_COLUMNS if name not in CONTENT_KEY)

# Follower count suffixes, mapped to the number of zeros that each represents.
COUNT_SUFFIX_ZEROS = {"k": 3, "M": 6, "B": 9}

# Boilerplate that the scraper adds to the save location and the media type.
SAVE_PREFIX = "Local save in "
FORMAT_NOTE = "(story page format)"

# Valid media types after cleaning.
MEDIA_TYPES = ("image", "video", "multi-video")
