"""DataFrame transformations that build the study's tables. The jobs are responsible for writing them."""
