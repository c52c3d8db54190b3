"""DataFrame operators: graph modelling, bundle checks, versions, graph analysis."""
