"""Price research across a resale marketplace and a retailer, built on PySpark.

A *product* (``spu_id``) has *variants* (``sku_id``) by size and colour. The manufacturer's code ``style_id``
is the join key between a product and a retail *listing* (``goods_no``). A *pick* is a variant that the retailer
has in stock for less than its resale price net of the marketplace fee.
"""

__version__ = "0.1.0"
