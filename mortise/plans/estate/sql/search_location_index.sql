-- The index must find exactly what a scan of the listings finds.
{{nearby_properties}}
