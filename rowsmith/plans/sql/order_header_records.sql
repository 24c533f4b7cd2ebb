-- element order open
SELECT orderid,
       {'shipname': shipname, 'shipaddress': shipaddress, 'shipcity': shipcity, 'shippostalcode': shippostalcode,
        'shipcountry': shipcountry} AS ship,
       {'shipname': shipname, 'shipaddress': shipaddress, 'shipcity': shipcity, 'shippostalcode': shippostalcode,
        'shipcountry': shipcountry, 'orderid': orderid, 'customerid': customerid, 'orderdate': orderdate} AS record
FROM order_headers
