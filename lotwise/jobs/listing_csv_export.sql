-- Stored listings in the 26-column text export layout.
SELECT coalesce(vin_code, '') AS VIN, coalesce(listing_make, '') AS Listing_Make,
       coalesce(listing_model, '') AS Listing_Model, coalesce(listing_trim, '') AS Listing_Trim,
       coalesce(listing_model_detail, '') AS Listing_Model_Detail,
       coalesce(CAST(listing_year AS VARCHAR), '') AS Listing_Year, coalesce(CAST(mileage AS VARCHAR), '') AS Mileage,
       coalesce(city, '') AS City, coalesce(state, '') AS State, coalesce(listing_date, '') AS Listing_Date,
       coalesce(CAST(price AS VARCHAR), '') AS Price, coalesce(cond, '') AS Condition,
       coalesce(seller_type, '') AS Seller_Type, coalesce(vhr_link, '') AS VHR_Link,
       coalesce(listing_exterior_color, '') AS Listing_Exterior_Color,
       coalesce(listing_interior_color, '') AS Listing_Interior_Color,
       coalesce(listing_transmission, '') AS Listing_Transmission,
       coalesce(listing_transmission_detail, '') AS Listing_Transmission_Detail,
       coalesce(listing_title, '') AS Listing_Title, coalesce(listing_url, '') AS Listing_URL,
       coalesce(listing_engine_size, '') AS Listing_Engine_Size,
       coalesce(listing_description, '') AS Listing_Description,
       coalesce(CAST(sold_state AS VARCHAR), '') AS Sold_Status, coalesce(sold_date, '') AS Sold_Date,
       coalesce(listing_body_type, '') AS Listing_Body_Type, coalesce(listing_drivetrain, '') AS Listing_Drivetrain
FROM listing_snapshot
