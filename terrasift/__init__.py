"""terrasift: a Spark engine that searches lidar and optical imagery for candidate
archaeological sites.

Every step works on DataFrames keyed by ``aoi_id`` so one job handles any number of
areas of interest (AOIs) at once. Rasters are cell tables, not in-memory arrays, so no
raster ever has to fit on one machine.

Layout:

* ``sources``   -- table schemas and readers, beam flattening, tile scan/sink, manifests,
                   ranking replies.
* ``functions`` -- column expressions: grids, UTM projection, WKT and label formatting.
* ``operators`` -- DataFrame -> DataFrame building blocks: shot filters, canopy layer,
                   statistics, ranking, histograms, neighbour joins, connected components,
                   DBSCAN, scene selection, imagery clipping and regridding, run comparison.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``: the site search, ingest
                   jobs and one job per reported table.
* ``streaming`` -- Structured Streaming versions of the running shot counts and the
                   current scene catalog.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
