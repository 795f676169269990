"""The ten warehouse models, from staging to marts, as DataFrame transformations."""
