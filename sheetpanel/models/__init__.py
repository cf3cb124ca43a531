"""Statistical estimation and model fitting, implemented as DataFrame transformations."""
