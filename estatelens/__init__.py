"""estatelens: Spark jobs for French real-estate listings and open sales records.

Listings from web portals and sales from the open register arrive as message
topics, staged documents and landed HTTP responses. The jobs here clean and
validate them, extract new rows incrementally, impute and score energy
classes, attach geography, and report price against energy performance and
the health of each run. Every operator is a DataFrame -> DataFrame function
that works on a batch table or a streaming DataFrame alike.
"""

__version__ = "0.1.0"
