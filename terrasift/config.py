"""Default parameters of the site search.

These are the values the search has always used; every operator takes them as
arguments so a caller can change them per run.
"""

# Target grid resolution in degrees (EPSG:4326), about 30 m at the equator.
GRID_RESOLUTION_DEG = 0.00027
# A shot flags low canopy when its 95th-percentile relative height is below this (m).
LOW_CANOPY_M = 30.0
# Index (0-based) of the 95th percentile in a 101-value relative-height profile.
RH95_INDEX = 95
# Lidar product and version searched in the granule catalog.
LIDAR_PRODUCT = "GEDI02_A"
LIDAR_VERSION = "002"
# Lidar file suffixes that hold beams (case as written).
LIDAR_SUFFIXES = (".h5", ".HDF5")
# Dataset name prefixes inside a beam.
LAT_PREFIX = "lat_lowestmode"
LON_PREFIX = "lon_lowestmode"
QUALITY_PREFIX = "quality_flag"
BEAM_PREFIX = "BEAM"
# Optical scene search.
SCENE_COLLECTION = "sentinel-2-l2a"
SCENE_START = "2023-06-01"
SCENE_END = "2023-08-31"
SOIL_BANDS = ("red", "nir")
# Unknown cloud cover sorts as this percentage.
MISSING_CLOUD_COVER = 101.0
# Band pixels equal to this value hold no data.
BAND_NODATA = 0
# Imagery tiles are at most this many pixels on a side.
TILE_SIZE = 64
# Points sampled along each box edge when projecting a box.
EDGE_POINTS = 21
# Cells taken from the score layer, and sites reported per AOI.
TOP_N_CELLS = 2000
TOP_K_SITES = 5
# Density clustering defaults of the library operator, and of the site search.
DBSCAN_EPS_M = 100.0
DBSCAN_MIN_SAMPLES = 5
SITE_EPS_M = 1000.0
SITE_MIN_SAMPLES = 2
# Coordinates of a selected cell are taken at this offset from its top-left corner,
# in cells; 1.0 puts them on the south-east corner, 0.5 on the true centre.
CELL_OFFSET = 1.0
# Equal-width histogram bins.
HISTOGRAM_BINS = 50
# Largest allowed centroid drift between runs of one AOI (m).
DRIFT_TOLERANCE_M = 50.0
# Text used in reports when a run has no code revision.
NO_GIT_SHA = "N/A (git error or not a repo)"
