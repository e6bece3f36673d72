"""Read array files as long-format tables: Zarr stores, classic NetCDF files and GeoTIFFs.

All three formats store arrays as uniformly shaped numeric blocks. Each format's module only locates those blocks;
`importing` parallelizes reads by block rather than by file, so one huge file is read as fast as many small ones.
"""
