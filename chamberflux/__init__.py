"""Chamber gas flux analytics on Spark.

Turns archives of soil-chamber gas-analyser logs into blank-corrected soil gas
fluxes: layout detection, time-format inference, gas standardisation, cycle and
sample labelling, settling removal, flux, blank correction, visit statistics,
wide results and plotting tables, plus archive quality reports and streaming
jobs. See ``chamberflux.plans.queries`` for the named jobs and
``chamberflux.plans.archive.FluxArchive`` for the whole chain.
"""

__version__ = "0.1.0"
